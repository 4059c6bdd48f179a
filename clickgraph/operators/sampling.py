"""Draw click events from a pool of pairs, uniformly and with replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sample_clicks(spark: SparkSession, pool: DataFrame, draws: int, seed: int, pool_size: int) -> DataFrame:
    """``draws`` rows, each a copy of one pool row picked independently and uniformly.

    ``pool`` carries ``position`` 1..``pool_size`` (as :func:`heaviest_pairs`
    gives it). Draw i takes position ``xxhash64(seed, i) mod pool_size + 1``, so
    the same seed gives the same rows on any cluster. The pool is at most the
    size the caller cut it to, which is what makes broadcasting it safe.
    """
    picks = spark.range(draws).select(
        (F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(int(pool_size))) + 1).cast("int").alias("position")
    )
    return picks.join(F.broadcast(pool.select("position", "prev_title", "curr_title", "type")), "position")
