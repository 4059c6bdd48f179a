"""Helpers shared by the corpus operators: text columns, stored tables, column maths."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: The six ASCII white-space characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(name: str = "text") -> Column:
    """The text of a document; a missing one counts as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone.

    Pure ASCII text takes the plain ``lower``, which is much faster.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the frame doesn't have yet."""
    while name.lower() in (column.lower() for column in df.columns):
        name += "_"
    return name


def share_package(spark: SparkSession) -> None:
    """Give the executors' Python this package, also where it isn't installed there."""
    _share_package(spark.sparkContext.applicationId, spark)


@lru_cache(maxsize=1)
def _share_package(application: str, spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(), package.name)
    spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column, block: int = 64) -> Column:
    """For each element, the sum of those before it.

    Sums whole blocks first, so the work stays near linear in long arrays.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def over_blocks(v: Column) -> Column:
        count = F.ceil(F.size(v) / F.lit(block)).cast("int")
        sums = F.transform(F.sequence(F.lit(0), count - 1), lambda b: total(F.slice(v, b * block + 1, F.lit(block))))
        before = let(sums, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))
        return let(
            before,
            lambda s: F.transform(
                v,
                lambda _, i: F.get(s, F.floor(i / F.lit(block)).cast("int"))
                + total(F.slice(v, F.floor(i / F.lit(block)).cast("int") * block + 1, i % block)),
            ),
        )

    return F.when(F.size(values) == 0, F.array().cast("array<bigint>")).otherwise(over_blocks(values))
