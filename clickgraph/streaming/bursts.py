"""Bursts of traffic: each referrer's clicks with no long pause between them.

The stream is judged by seconds of arrival, as :mod:`clickgraph.streaming.windowed`
does it: a click at or before the watermark of its second is dropped, so the bursts
are the same however the stream is cut. Bursts that a later click can still
lengthen are carried from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickgraph.operators.clicks import CLICK_TOPIC, decode_clicks
from clickgraph.sources.tables import spread
from clickgraph.streaming import epochs, windowed
from clickgraph.streaming.live import arrival_second
from clickgraph.streaming.runner import with_trigger

BURST_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("started", T.TimestampType()),
        T.StructField("ended", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ]
)


def pieces(clicks: DataFrame, gap_s: int) -> DataFrame:
    """Clicks of one referrer in one span as long as the gap, which always belong together.

    However busy a referrer is, it has few pieces: one for each such span.
    """
    span = F.floor(F.unix_micros("timestamp") / F.lit(gap_s * 1_000_000))
    return clicks.groupBy(F.col("prev_title").alias("source"), span.alias("_span")).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("count")
    ).drop("_span")


def joined(parts: DataFrame, gap_s: int) -> DataFrame:
    """Bursts from parts of bursts: parts less than the gap apart are one."""
    by_start = Window.partitionBy("source").orderBy("started", "ended")
    before = F.max(F.unix_micros("ended")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("started") - before >= gap_s * 1_000_000, F.lit(True))
    numbered = parts.withColumn("_starts", starts.cast("long")).withColumn(
        "_burst", F.sum("_starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("source", "_burst").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("count").cast("long").alias("count")
    ).drop("_burst")


def start_bursts(
    messages: DataFrame,
    base: str,
    checkpoint: str,
    gap_s: int = 300,
    delay_s: int = 600,
    every: str | None = "1 second",
    topic: str = CLICK_TOPIC,
) -> StreamingQuery:
    """Start finding bursts on a stream of click messages; tables go below ``base``."""
    spark = messages.sparkSession
    for name, schema in (("closed", BURST_SCHEMA), ("open", BURST_SCHEMA), ("state", windowed.STATE_SCHEMA)):
        epochs.create_table(spark, f"{base}/{name}", schema)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        clicks = decode_clicks(spread(batch), topic=topic, keep=["arrival_ts"]).persist()
        state = epochs.previous_epoch(session, f"{base}/state", windowed.STATE_SCHEMA, epoch_id)
        before = state.first() if state is not None else None
        marks = windowed.batch_watermarks(clicks, delay_s, before)
        timed = clicks.withColumn("batch_time", arrival_second()).join(marks, "batch_time")
        parts = pieces(timed.where("watermark IS NULL OR timestamp > watermark"), gap_s)
        waiting = epochs.previous_epoch(session, f"{base}/open", BURST_SCHEMA, epoch_id)
        bursts = joined(parts if waiting is None else parts.unionByName(waiting), gap_s).persist()
        after = windowed.advance(clicks, before)
        # Later clicks lie after this mark. The newest second may go on, so its own clicks don't move it yet.
        mark = None if after is None or after[1] is None else after[1] - delay_s * 1_000_000
        over = F.lit(False) if mark is None else F.unix_micros("ended") + gap_s * 1_000_000 <= F.lit(mark)
        epochs.write_epoch(bursts.where(over), f"{base}/closed", epoch_id)
        epochs.write_epoch(bursts.where(~over), f"{base}/open", epoch_id)
        epochs.write_epoch(session.createDataFrame([after] if after else [], windowed.STATE_SCHEMA), f"{base}/state", epoch_id)
        bursts.unpersist()
        clicks.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def read_bursts(spark: SparkSession, base: str) -> DataFrame:
    """All bursts so far, those that may go on included."""
    closed = epochs.read_table(spark, f"{base}/closed", BURST_SCHEMA).drop(epochs.EPOCH)
    last = spark.read.parquet(f"{base}/state").agg(F.max(epochs.EPOCH)).first()[0]
    if last is None:
        return closed
    return closed.unionByName(epochs.previous_epoch(spark, f"{base}/open", BURST_SCHEMA, last + 1))
