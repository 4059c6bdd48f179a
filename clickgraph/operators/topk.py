"""Top-k, overall and per key.

Overall top-k plans as ``TakeOrderedAndProject`` (a per-partition top-k and a
small merge), never a full sort. Per-key top-k filters ``row_number`` so the
planner inserts ``WindowGroupLimit`` on both sides of the shuffle: each map
task forwards at most k rows per key, so a hot key cannot flood one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first k rows in ``order`` with their 1-based position.

    ``order`` must be a total order for the positions to be deterministic.
    """
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first k rows of every key in ``order`` with their 1-based position in the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(position, F.row_number().over(w))
        .where(F.col(position) <= k)
        .withColumn(position, F.col(position).cast("int"))
    )
