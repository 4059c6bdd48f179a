"""Live per-referrer counts: one row per (arrival second, referrer).

A live batch is one second of arrival (``batch_time``). Each batch is counted
alone, with no carry-over between batches: clicks per referrer and the latest
click time among them. A late click counts in the batch it arrives in.

The streaming job reads the click topic with the declared payload schema,
quarantines payloads that do not decode and writes every micro-batch into its
own epoch partition, so a replayed micro-batch replaces itself. An arrival
second cut across two micro-batches leaves two partial rows; both measures
merge exactly (sum and max), and :func:`read_live_counts` merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickgraph.operators.clicks import CLICK_TOPIC, split_payloads, stage_payloads
from clickgraph.sources.tables import spread
from clickgraph.streaming import days, epochs
from clickgraph.streaming.runner import with_trigger

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def arrival_second(col: str = "arrival_ts"):
    return F.date_trunc("second", F.col(col))


def live_counts(clicks: DataFrame) -> DataFrame:
    """Per arrival second and referrer: clicks and their latest click time.

    ``clicks`` are decoded clicks that kept ``arrival_ts``.
    """
    return clicks.groupBy(
        arrival_second().alias("batch_time"), F.col("prev_title").alias("source")
    ).agg(F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("timestamp"))


def judge_payloads(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """What the live table and the quarantine need of each message.

    Only a rejected payload keeps its id and text, so that the rows take little memory.
    """
    rejected = F.col("_reason").isNotNull()
    return stage_payloads(messages, topic).select(
        "arrival_ts",
        F.col("_payload.prev_title").alias("prev_title"),
        F.col("_click_time").alias("timestamp"),
        F.when(rejected, F.col("message_id")).alias("message_id"),
        F.when(rejected, F.col("value")).alias("value"),
        F.col("_reason").alias("reason"),
    )


def start_live_counts(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = "1 second",
    topic: str = CLICK_TOPIC,
) -> StreamingQuery:
    """Start the live job on a stream of click messages.

    Writes the live table and the quarantine as epoch tables. Any failure to
    write fails the query; the checkpoint makes a restart resume where the
    last committed micro-batch ended.
    """
    spark = messages.sparkSession
    epochs.create_table(spark, table, LIVE_SCHEMA)
    epochs.create_table(spark, quarantine, REJECT_SCHEMA)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        judged = judge_payloads(spread(batch), topic).persist()
        epochs.write_epoch(live_counts(judged.where("reason IS NULL")), table, epoch_id)
        epochs.write_epoch(judged.where("reason IS NOT NULL").select(*REJECT_SCHEMA.fieldNames()), quarantine, epoch_id)
        judged.unpersist()

    writer = (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, every).start()


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_time", "source").agg(
        F.sum("count").cast("long").alias("count"), F.max("timestamp").alias("timestamp")
    )


def read_live_counts(spark: SparkSession, table: str, folded: str | None = None) -> DataFrame:
    """The live series: one row per (batch_time, source), partial rows merged.

    With ``folded``, where :func:`compact_live_counts` keeps the table's days, only
    the micro-batches after those days are opened.
    """
    if folded is None:
        return _merged(epochs.read_table(spark, table, LIVE_SCHEMA))
    return days.read_folded(spark, table, folded, LIVE_SCHEMA, _merged)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected payloads; a replayed epoch replaced itself, so ids are unique."""
    return epochs.read_table(spark, path, REJECT_SCHEMA).drop(epochs.EPOCH)


def start_processing_batches(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    every: str = "1 second",
    topic: str = CLICK_TOPIC,
) -> StreamingQuery:
    """The live counts as a processing-time trigger cuts them: each micro-batch is
    counted alone and stamped with its id and the time it ran. Which clicks share
    a batch depends on when they arrived relative to the trigger."""
    spark = messages.sparkSession
    schema = T.StructType(
        [T.StructField("batch_time", T.TimestampType())] + LIVE_SCHEMA.fields[1:]
    )
    epochs.create_table(spark, table, schema)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        good, _ = split_payloads(batch, topic=topic)
        counts = good.groupBy(F.col("prev_title").alias("source")).agg(
            F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("timestamp")
        )
        stamped = counts.select(F.date_trunc("second", F.current_timestamp()).alias("batch_time"), "source", "count", "timestamp")
        epochs.write_epoch(stamped, table, epoch_id)

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=every).start()


def read_processing_batches(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType([T.StructField("batch_time", T.TimestampType())] + LIVE_SCHEMA.fields[1:])
    rows = epochs.read_table(spark, table, schema)
    return rows.select(F.col(epochs.EPOCH).alias("batch_id"), "batch_time", "source", "count", "timestamp")


def compact_quarantine(spark: SparkSession, path: str, target: str, running: bool = True) -> None:
    """Fold the quarantine's new micro-batches into one folder per UTC day of arrival."""
    days.fold(spark, path, target, REJECT_SCHEMA, F.to_date("arrival_ts"), lambda rows: rows, ["arrival_ts", "message_id"], running)


def read_quarantine_days(spark: SparkSession, target: str) -> DataFrame:
    """The folded quarantine with its ``day``."""
    return days.read_days(spark, target, REJECT_SCHEMA)


def compact_live_counts(spark: SparkSession, table: str, target: str, running: bool = True) -> None:
    """Fold the new micro-batches of a live table into one folder per UTC day of ``batch_time``."""
    days.fold(spark, table, target, LIVE_SCHEMA, F.to_date("batch_time"), _merged, ["batch_time", "source"], running)


def read_live_days(spark: SparkSession, target: str) -> DataFrame:
    """The folded live series with its ``day``."""
    return days.read_days(spark, target, LIVE_SCHEMA)
