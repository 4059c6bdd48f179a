"""Lookup keys as users type them, referrer names and dates, and short keys for titles."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# External referrers share the page-title namespace under this prefix.
REFERRER_PREFIX = "other-"
# The six referrers the live dashboard shows, as users type them.
DASHBOARD_REFERRERS = ("google", "wikipedia", "bing", "yahoo", "twitter", "facebook")

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def prefixed(key: Column) -> Column:
    """The stored source name for a typed short name: ``google`` -> ``other-google``."""
    return F.concat(F.lit(REFERRER_PREFIX), key)


def strict_date(text: Column) -> Column:
    """Read ``yyyy-MM-dd`` with two-digit month and day naming a real date; else null."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def hashed(text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(text))


def distinct_keys(titles: DataFrame, column: str) -> Callable[[str], Column]:
    """A function that gives the short key of a title column, different for all these distinct ``titles``.

    Two of them hardly ever share a hash; if so, the next seed is tried.
    """
    for seed in itertools.count():
        shared = titles.groupBy(hashed(column, seed)).count().where("count > 1")
        if not shared.head(1):
            return lambda text: hashed(text, seed)
