"""Running click totals per referrer, kept as streaming state.

A plain streaming aggregation: Spark keeps one state row per referrer in its
checkpointed state store, so the totals are the same however the stream is
cut, stopped and restarted. Each micro-batch's updated rows land in its epoch
partition; a referrer's largest total is its current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickgraph.operators.clicks import CLICK_TOPIC, decode_clicks
from clickgraph.operators.traffic import source_activity
from clickgraph.streaming import days, epochs
from clickgraph.streaming.runner import with_trigger

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def start_running_totals(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    every: str | None = "1 second",
    topic: str = CLICK_TOPIC,
) -> StreamingQuery:
    epochs.create_table(messages.sparkSession, table, TOTALS_SCHEMA)
    totals = source_activity(decode_clicks(messages, topic=topic))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        epochs.write_epoch(batch.select(*TOTALS_SCHEMA.fieldNames()), table, epoch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, every).start()


def _newest(rows: DataFrame) -> DataFrame:
    # Totals only grow, so a referrer's newest ones are its largest.
    return rows.groupBy("source").agg(F.max("count").alias("count"), F.max("timestamp").alias("timestamp"))


def read_running_totals(spark: SparkSession, table: str, folded: str | None = None) -> DataFrame:
    """Each referrer's newest total.

    With ``folded``, where :func:`compact_running_totals` keeps earlier totals, only
    the micro-batches after them are opened.
    """
    if folded is None:
        return _newest(epochs.read_table(spark, table, TOTALS_SCHEMA))
    return days.read_folded(spark, table, folded, TOTALS_SCHEMA, _newest)


def compact_running_totals(spark: SparkSession, table: str, target: str, running: bool = True) -> None:
    """Fold the new micro-batches into one row per referrer. Totals belong to no day."""
    days.fold(spark, table, target, TOTALS_SCHEMA, F.lit(None).cast("date"), _newest, ["source"], running)
