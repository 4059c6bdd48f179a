"""Micro-batch tables folded into days.

A stream writes one small folder per micro-batch. :func:`fold` moves what has
arrived since the last time into one folder per UTC day and :func:`read_folded`
reads those days and only the micro-batches after them, so neither opens more
folders as the stream grows older.

Folded days are never changed in place. Those that get new rows are written anew
below a version, the number of the last micro-batch in it, and readers move to them
when one small file lists them. Run one fold of a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickgraph.streaming import epochs

Merge = Callable[[DataFrame], DataFrame]


def _listed(spark: SparkSession, target: str) -> DataFrame | None:
    """Each day and the version it is read from: one row per day, so small."""
    try:
        listed = spark.read.schema("day date, version bigint").parquet(f"{target}/current")
    except AnalysisException:  # nothing is folded yet
        return None
    return listed.groupBy("day").agg(F.max("version").alias("version"))


def _last_folded(spark: SparkSession, target: str) -> int | None:
    listed = _listed(spark, target)
    return None if listed is None else listed.agg(F.max("version")).first()[0]


def read_days(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The folded rows with their ``day``."""
    listed = _listed(spark, target)
    full = T.StructType([*schema.fields, T.StructField("version", T.LongType()), T.StructField("day", T.DateType())])
    if listed is None:
        return spark.createDataFrame([], full).drop("version")
    rows, newest = spark.read.schema(full).parquet(f"{target}/days"), F.broadcast(listed)
    current = (rows["version"] == newest["version"]) & rows["day"].eqNullSafe(newest["day"])
    return rows.join(newest, current, "left_semi").drop("version")


def fold(
    spark: SparkSession,
    table: str,
    target: str,
    schema: T.StructType,
    day: Column,
    merge: Merge,
    order: list[str],
    running: bool = True,
) -> None:
    """Fold the micro-batches of ``table`` that have arrived since the last fold.

    ``merge`` joins rows that belong together and keeps the columns of ``schema``.
    While the stream is ``running``, its newest micro-batch may still be written and
    is left for the next fold.
    """
    fresh = epochs.read_after(spark, table, schema, _last_folded(spark, target))
    last = fresh.agg(F.max(epochs.EPOCH)).first()[0]
    if running and last is not None:
        last = fresh.where(F.col(epochs.EPOCH) < last).agg(F.max(epochs.EPOCH)).first()[0]
    if last is None:
        return
    fresh = fresh.where(F.col(epochs.EPOCH) <= last).drop(epochs.EPOCH).withColumn("day", day)
    # One row per day.
    touched = F.broadcast(fresh.select(F.col("day").alias("_day")).distinct())
    old = read_days(spark, target, schema)
    old = old.join(touched, old["day"].eqNullSafe(touched["_day"]), "left_semi")
    merged = merge(old.unionByName(fresh).drop("day")).withColumn("day", day)
    days = f"{target}/days/version={last}"
    merged.repartitionByRange("day", *order).sortWithinPartitions("day", *order).write.mode("overwrite").partitionBy("day").parquet(days)
    changed = touched.select(F.col("_day").alias("day"), F.lit(last).cast("long").alias("version"))
    changed.coalesce(1).write.mode("append").parquet(f"{target}/current")


def read_folded(spark: SparkSession, table: str, target: str, schema: T.StructType, merge: Merge) -> DataFrame:
    """Every row once: the folded days and the micro-batches after them, merged."""
    fresh = epochs.read_after(spark, table, schema, _last_folded(spark, target)).drop(epochs.EPOCH)
    return merge(read_days(spark, target, schema).drop("day").unionByName(fresh))
