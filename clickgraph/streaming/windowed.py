"""Clicks per referrer per event-time window, behind a watermark.

Batches are seconds of arrival, taken in order. The watermark of a batch is
the latest click time in all earlier batches minus a delay (none before the
first batch). A click is dropped as late when its window ends at or before the
watermark of its batch; dropped clicks go to a side table for auditing.

Spark's own watermark moves once per micro-batch, so its results depend on
how the stream happens to be cut. This job computes the watermark per arrival
second inside each micro-batch instead. A one-row state table carries the newest
second and the latest click times before and up to it, so the counts are the same
however the stream is cut and however often it restarts. Window counts of
each micro-batch are stored in that micro-batch's epoch partition and summed
on read. Open windows are carried from one micro-batch to the next, and each is
emitted once, when the watermark has passed its end.

The per-second watermark is a running maximum. It is computed in two levels,
within each day and then across days, so no window operator ever holds more
than one day of seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickgraph.operators.clicks import CLICK_TOPIC, decode_clicks
from clickgraph.sources.tables import spread
from clickgraph.streaming import days, epochs
from clickgraph.streaming.live import arrival_second
from clickgraph.streaming.runner import with_trigger

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ]
)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
    ]
)

#: In microseconds since 1970: the newest arrival second, the latest click time that came
#: before that second, and the latest of all.
STATE_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("second", "before", "reached")])


def _seconds(n: int) -> Column:
    return F.expr(f"INTERVAL '{int(n)}' SECOND")


def batch_watermarks(clicks: DataFrame, delay_s: int, carried: Row | None = None) -> DataFrame:
    """One row per arrival second: its watermark (null when nothing came before)."""
    per_second = clicks.groupBy(arrival_second().alias("batch_time")).agg(F.max("timestamp").alias("_max"))
    per_second = per_second.withColumn("_day", F.to_date("batch_time"))
    within = Window.partitionBy("_day").orderBy("batch_time").rowsBetween(Window.unboundedPreceding, -1)
    per_second = per_second.withColumn("_before_in_day", F.max("_max").over(within))
    # One row per day: the running maximum across days runs over a table whose
    # size is the number of days in the stream, not the number of clicks.
    days = per_second.groupBy("_day").agg(F.max("_max").alias("_day_max"))
    across = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_day_max").over(across).alias("_before_day"))
    prior = [F.col("_before_in_day"), F.col("_before_day")]
    if carried is not None:
        # A second that the last micro-batch began doesn't count its own clicks as earlier.
        later = F.unix_micros("batch_time") > F.lit(carried["second"])
        prior.append(F.timestamp_micros(F.when(later, F.lit(carried["reached"])).otherwise(F.lit(carried["before"]).cast("long"))))
    joined = per_second.join(days, "_day")
    return joined.select("batch_time", (F.greatest(*prior) - _seconds(delay_s)).alias("watermark"))


def classify(clicks: DataFrame, width_s: int, delay_s: int, carried: Row | None = None) -> DataFrame:
    """Clicks with their batch, window start, batch watermark and a ``late`` flag."""
    marks = batch_watermarks(clicks, delay_s, carried)
    staged = clicks.withColumn("batch_time", arrival_second()).join(marks, "batch_time")
    start = F.window("timestamp", f"{int(width_s)} seconds").start
    staged = staged.withColumn("window_start", start)
    end = F.col("window_start") + _seconds(width_s)
    late = F.col("watermark").isNotNull() & (end <= F.col("watermark"))
    return staged.withColumn("late", F.coalesce(late, F.lit(False)))


def window_counts(classified: DataFrame) -> DataFrame:
    kept = classified.where(~F.col("late"))
    return kept.groupBy(F.col("prev_title").alias("source"), "window_start").agg(
        F.count(F.lit(1)).alias("count")
    )


def late_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("late")).select(
        "message_id", F.col("prev_title").alias("source"), "timestamp", "batch_time", "watermark"
    )


def windowed_counts(clicks: DataFrame, width_s: int = 1, delay_s: int = 5) -> DataFrame:
    """The whole computation over a bounded set of clicks that kept ``arrival_ts``."""
    return window_counts(classify(clicks, width_s, delay_s))


def advance(clicks: DataFrame, carried: Row | None) -> tuple[int, int | None, int] | None:
    """The state after a micro-batch; None before the first click."""
    arrived, clicked = F.unix_micros(arrival_second()), F.unix_micros("timestamp")
    newest = clicks.agg(F.max(arrived)).first()[0]
    if newest is None:
        return tuple(carried) if carried is not None else None
    second = max(newest, carried["second"]) if carried is not None else newest
    before, reached = clicks.agg(F.max(F.when(arrived < second, clicked)), F.max(clicked)).first()
    befores, all_clicks = [before], [reached]
    if carried is not None:
        befores.append(carried["before"] if carried["second"] == second else carried["reached"])
        all_clicks.append(carried["reached"])
    return second, max((t for t in befores if t is not None), default=None), max(all_clicks)


def _ended(width_s: int, delay_s: int, clicked: int | None) -> Column:
    """Windows that the watermark after a click at ``clicked`` has passed."""
    if clicked is None:
        return F.lit(False)
    return F.unix_micros(F.col("window_start")) + (int(width_s) + int(delay_s)) * 1_000_000 <= F.lit(clicked)


class WindowedTables:
    """Where one windowed job keeps its tables."""

    def __init__(self, base: str):
        self.counts = f"{base}/counts"
        self.late = f"{base}/late"
        self.closed = f"{base}/closed"
        self.open = f"{base}/open"
        self.state = f"{base}/state"


def start_windowed_counts(
    messages: DataFrame,
    base: str,
    checkpoint: str,
    width_s: int = 1,
    delay_s: int = 5,
    every: str | None = "1 second",
    topic: str = CLICK_TOPIC,
) -> StreamingQuery:
    """Start the windowed job on a stream of click messages; tables go below ``base``."""
    spark = messages.sparkSession
    tables = WindowedTables(base)
    epochs.create_table(spark, tables.counts, WINDOW_SCHEMA)
    epochs.create_table(spark, tables.late, LATE_SCHEMA)
    epochs.create_table(spark, tables.closed, WINDOW_SCHEMA)
    epochs.create_table(spark, tables.open, WINDOW_SCHEMA)
    epochs.create_table(spark, tables.state, STATE_SCHEMA)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        clicks = decode_clicks(spread(batch), topic=topic, keep=["arrival_ts"]).persist()
        state = epochs.previous_epoch(session, tables.state, STATE_SCHEMA, epoch_id)
        before = state.first() if state is not None else None
        classified = classify(clicks, width_s, delay_s, before).persist()
        counted = window_counts(classified).persist()
        epochs.write_epoch(counted, tables.counts, epoch_id)
        epochs.write_epoch(late_rows(classified), tables.late, epoch_id)
        after = advance(clicks, before)
        epochs.write_epoch(session.createDataFrame([after] if after else [], STATE_SCHEMA), tables.state, epoch_id)
        # The newest second may go on in the next micro-batch, so its own clicks close no window yet.
        ended = _ended(width_s, delay_s, after[1] if after else None)
        waiting = epochs.previous_epoch(session, tables.open, WINDOW_SCHEMA, epoch_id)
        windows = _merged(counted if waiting is None else counted.unionByName(waiting)).persist()
        epochs.write_epoch(windows.where(ended), tables.closed, epoch_id)
        epochs.write_epoch(windows.where(~ended), tables.open, epoch_id)
        windows.unpersist()
        counted.unpersist()
        classified.unpersist()
        clicks.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def _merged(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source", "window_start").agg(F.sum("count").cast("long").alias("count"))


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Final count per (source, window_start): the epochs' partial counts summed."""
    return _merged(epochs.read_table(spark, path, WINDOW_SCHEMA))


def read_closed_windows(spark: SparkSession, base: str, ended: tuple[int, int] | None = None) -> DataFrame:
    """Windows that can no longer change, each once.

    While the stream runs, its newest arrival second may still go on. Once it
    has stopped, pass the job's width and delay in seconds as ``ended`` to add
    the windows that this last second closed.
    """
    tables = WindowedTables(base)
    closed = epochs.read_table(spark, tables.closed, WINDOW_SCHEMA).drop(epochs.EPOCH)
    last = spark.read.parquet(tables.state).agg(F.max(epochs.EPOCH)).first()[0] if ended else None
    if last is None:
        return closed
    state = epochs.previous_epoch(spark, tables.state, STATE_SCHEMA, last + 1).first()
    waiting = epochs.previous_epoch(spark, tables.open, WINDOW_SCHEMA, last + 1)
    return closed.unionByName(waiting.where(_ended(*ended, state["reached"])))


def read_late_clicks(spark: SparkSession, base: str) -> DataFrame:
    return epochs.read_table(spark, WindowedTables(base).late, LATE_SCHEMA).drop(epochs.EPOCH)


def compact_window_counts(spark: SparkSession, table: str, target: str, running: bool = True) -> None:
    """Fold the new partial counts into final counts, one folder per UTC day of ``window_start``."""
    days.fold(spark, table, target, WINDOW_SCHEMA, F.to_date("window_start"), _merged, ["window_start", "source"], running)


def read_window_days(spark: SparkSession, target: str) -> DataFrame:
    """The folded window counts with their ``day``."""
    return days.read_days(spark, target, WINDOW_SCHEMA)
