"""Replay-safe micro-batch tables.

A ``foreachBatch`` sink writes each micro-batch into its own ``epoch``
partition. Spark replays an epoch after a
failure with the same id and the same rows, so the replay replaces its own
partition and nothing is added twice. Readers merge the partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch"


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Make ``df`` one epoch's partition of a table, also if it has no rows."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={int(epoch_id)}")


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make an empty epoch table so readers work before the first batch lands."""
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    spark.createDataFrame([], full).write.mode("append").partitionBy(EPOCH).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).parquet(path)


def _from(epoch: int) -> str:
    """A path pattern for the folders of this micro-batch and all later ones."""
    digits = str(epoch)
    later = [f"{digits[:i]}[{int(d) + 1}-9]{'[0-9]' * (len(digits) - i - 1)}" for i, d in enumerate(digits) if d != "9"]
    return f"{EPOCH}={{{','.join([digits, *later, '[0-9]' * (len(digits) + 1) + '*'])}}}"


def read_after(spark: SparkSession, path: str, schema: T.StructType, epoch: int | None) -> DataFrame:
    """Rows of the micro-batches after ``epoch``, which must have its folder; all if None.

    Earlier folders are not opened, however many there are.
    """
    if epoch is None:
        return read_table(spark, path, schema)
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/{_from(epoch)}")
    return rows.where(F.col(EPOCH) > epoch)


def latest_before(spark: SparkSession, path: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """Rows of the newest epoch strictly before ``epoch_id`` (small state tables)."""
    rows = read_table(spark, path, schema).where(F.col(EPOCH) < epoch_id)
    newest = rows.agg(F.max(EPOCH).alias("_newest"))
    return rows.join(newest, rows[EPOCH] == newest["_newest"]).drop("_newest")


def previous_epoch(spark: SparkSession, path: str, schema: T.StructType, epoch_id: int) -> DataFrame | None:
    """Rows of epoch ``epoch_id - 1``, read from its own folder so the cost does
    not grow with the number of epochs. Spark numbers the micro-batches it
    runs consecutively, so that folder exists after the first epoch; when it
    does not (the first epoch, or a table started mid-stream), the newest
    earlier epoch is found by a scan."""
    if epoch_id <= 0:
        return None
    try:
        return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{EPOCH}={int(epoch_id) - 1}")
    except AnalysisException:
        return latest_before(spark, path, schema, epoch_id).drop(EPOCH)
