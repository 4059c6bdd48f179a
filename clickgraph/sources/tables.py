"""Parquet tables of a data folder, read by name with the columns a job needs."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.schemas import MESSAGE_SCHEMA
from clickgraph.session import fresh_path


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Callers select columns so the scan is pruned."""
    return spark.read.parquet(table_path(base_dir, name))


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run within the block remove their shuffle files when they end.

    Otherwise Spark keeps them until the driver next collects its garbage, by when
    a loop has filled the disks with those of all its steps.
    """
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new table in the shared folder and read it back.

    Later steps don't compute it again, and Spark can split a join with it where
    a key is frequent, which it can't where one side is an aggregate on that key.
    """
    path = fresh_path(df.sparkSession, name)
    with short_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def loop_store(spark: SparkSession, name: str) -> Callable[[DataFrame], DataFrame]:
    """A function that stores each step of a loop as :func:`stored` does, but keeps only the last two.

    A step may read the step before it. Cached frames must not read any: Spark would
    build them anew each time that such a step is replaced.
    """
    paths = itertools.cycle([fresh_path(spark, name), fresh_path(spark, name)])

    def store(df: DataFrame) -> DataFrame:
        path = next(paths)
        with short_shuffles(spark):
            df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return store


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch frame over all cores when its input has at most half as many splits.

    Parquet splits at row-group boundaries, so a small table written as one
    row group is read by one task, and payload parsing, the costly part of
    every click job, would run on one core. Large inputs have about as many
    splits as cores, at times a few less, or more. They are left alone, so they
    never pay for this shuffle and a task reads no more than its split.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster (Spark Connect) keep
        # the input as it is split.
        return df
    if 2 * splits <= cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The click topic as delivered messages, with the declared message columns.

    Arrival times are stored with a zone; they are read as UTC timestamps.
    """
    df = read_table(spark, base_dir, "click_messages")
    typed = df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields]
    )
    return spread(typed)


def stream_messages(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The click topic as a stream: a file source over the table's Parquet files.

    A broker would be read with :func:`clickgraph.sources.topic.read_kafka_topic`;
    both give the same columns.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/click_messages*.parquet")
