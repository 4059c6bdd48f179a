"""Queries over the live series and the streaming jobs that produce it.

Each query runs its streaming job over the click topic of a data folder with
an ``availableNow`` trigger into fresh folders below the shared checkpoint
folder, then reads the job's tables back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.operators import serving
from clickgraph.plans.common import CLICKS_SQL, PAYLOAD_SQL
from clickgraph.session import fresh_path, use_utc
from clickgraph.sources.tables import read_table, stream_messages
from clickgraph.streaming import archive as arch
from clickgraph.streaming import bursts, live, totals, windowed
from clickgraph.streaming.runner import drain

HOT_REFERRER = "other-google"
TRAILING_SPAN_S = 20 * 60


def run_live_job(spark: SparkSession, data_dir: str) -> str:
    """Run the live job over a data folder's click topic; returns its base folder."""
    use_utc(spark)
    base = fresh_path(spark, "live")
    query = live.start_live_counts(
        stream_messages(spark, data_dir), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint", every=None
    )
    drain(query)
    return base


def live_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job over the topic, fold its micro-batches into days and read the series back."""
    base = run_live_job(spark, data_dir)
    live.compact_live_counts(spark, f"{base}/table", f"{base}/by_day", running=False)
    return live.read_live_counts(spark, f"{base}/table", f"{base}/by_day")


def live_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live series: clicks per referrer per arrival second."""
    return live.read_live_counts(spark, f"{run_live_job(spark, data_dir)}/table").select("batch_time", "source", "count", "timestamp")


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referrer's newest live point."""
    return serving.latest_activity(live_series(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot referrer's newest 100 live points."""
    return serving.recent_activity(live_series(spark, data_dir), HOT_REFERRER, k=100)


def trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referrer's live points of its last 20 minutes."""
    return serving.trailing_range(live_series(spark, data_dir), TRAILING_SPAN_S)


def _dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.dashboard_sources(read_table(spark, data_dir, "referrers"))


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points of the dashboard referrers, oldest first."""
    return serving.series_points(live_series(spark, data_dir), _dashboard(spark, data_dir), k=100)


def series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live history response of each dashboard referrer."""
    return serving.series_json(live_series(spark, data_dir), _dashboard(spark, data_dir), k=100)


def latest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live polling response of each dashboard referrer."""
    return serving.latest_json(live_series(spark, data_dir), _dashboard(spark, data_dir))


def live_store_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live series as a (source, time, count)-keyed store keeps it."""
    return serving.reference_live_store(live_series(spark, data_dir))


def lookup_answers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged live-history lookup."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return serving.answer_history_lookups(requests, live_series(spark, data_dir), k=100)


def lookup_answers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged live-polling lookup."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return serving.answer_latest_lookups(requests, live_series(spark, data_dir))


def live_counts_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table compacted by day, twice, and read back."""
    base = run_live_job(spark, data_dir)
    for _ in range(2):
        live.compact_live_counts(spark, f"{base}/table", f"{base}/by_day", running=False)
    return live.read_live_days(spark, f"{base}/by_day")


def _run_windowed(spark: SparkSession, data_dir: str, width_s: int, delay_s: int) -> str:
    use_utc(spark)
    base = fresh_path(spark, "windowed")
    query = windowed.start_windowed_counts(
        stream_messages(spark, data_dir), base, f"{base}/checkpoint", width_s=width_s, delay_s=delay_s, every=None
    )
    drain(query)
    return base


def windowed_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per referrer per one-second window behind a five-second watermark."""
    base = _run_windowed(spark, data_dir, 1, 5)
    return windowed.read_window_counts(spark, windowed.WindowedTables(base).counts)


def windowed_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per referrer per hour behind a ten-minute watermark."""
    base = _run_windowed(spark, data_dir, 3600, 600)
    return windowed.read_window_counts(spark, windowed.WindowedTables(base).counts)


def windowed_counts_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-second windows the watermark closed, each emitted once."""
    return windowed.read_closed_windows(spark, _run_windowed(spark, data_dir, 1, 5), ended=(1, 5))


def late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks the one-second windowed job dropped as late."""
    return windowed.read_late_clicks(spark, _run_windowed(spark, data_dir, 1, 5))


def running_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per referrer kept as streaming state."""
    use_utc(spark)
    base = fresh_path(spark, "totals")
    query = totals.start_running_totals(stream_messages(spark, data_dir), f"{base}/table", f"{base}/checkpoint", every=None)
    drain(query)
    totals.compact_running_totals(spark, f"{base}/table", f"{base}/folded", running=False)
    return totals.read_running_totals(spark, f"{base}/table", f"{base}/folded")


def run_archive_job(spark: SparkSession, data_dir: str) -> str:
    """Archive a data folder's click topic; returns the archive folder."""
    use_utc(spark)
    base = fresh_path(spark, "archive")
    query = arch.start_archive(stream_messages(spark, data_dir), f"{base}/files", f"{base}/checkpoint", every=None)
    drain(query)
    return f"{base}/files"


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic and read the lines back with their hour."""
    return arch.read_archive(spark, run_archive_job(spark, data_dir))


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic and read the clicks back by folder pattern."""
    return arch.scan_archive(spark, arch.archive_pattern(run_archive_job(spark, data_dir)))


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream definition feeding the archive and the live job, each with its
    own checkpoint; reconciled per arrival hour."""
    use_utc(spark)
    base = fresh_path(spark, "fanout")
    messages = stream_messages(spark, data_dir)
    archiver = arch.start_archive(messages, f"{base}/archive", f"{base}/archive_checkpoint", every=None)
    counter = live.start_live_counts(
        messages, f"{base}/live", f"{base}/quarantine", f"{base}/live_checkpoint", every=None
    )
    drain(archiver)
    drain(counter)
    return reconcile_hours(
        arch.read_archive(spark, f"{base}/archive"),
        live.read_live_counts(spark, f"{base}/live"),
        live.read_quarantine(spark, f"{base}/quarantine"),
    )


def reconcile_hours(archived: DataFrame, series: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per arrival hour: lines archived, clicks counted live and payloads rejected."""
    a = archived.groupBy(F.to_timestamp("hour", "yyyyMMddHH").alias("hour")).agg(F.count(F.lit(1)).alias("archived"))
    c = series.groupBy(F.date_trunc("hour", "batch_time").alias("hour")).agg(F.sum("count").alias("clicks"))
    r = rejects.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour")).agg(F.count(F.lit(1)).alias("rejected"))
    both = c.join(r, "hour", "full_outer").join(a, "hour", "full_outer")
    return both.select(
        "hour",
        F.coalesce("archived", F.lit(0)).cast("long").alias("archived"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def traffic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waves of clicks that each referrer sends."""
    use_utc(spark)
    base = fresh_path(spark, "bursts")
    drain(bursts.start_bursts(stream_messages(spark, data_dir), base, f"{base}/checkpoint", every=None))
    return bursts.read_bursts(spark, base)


_LIVE_SQL = CLICKS_SQL + """
, live AS (
  SELECT date_trunc('second', arrival_ts) AS batch_time, prev_title AS source,
         count(*) AS count, max(timestamp) AS timestamp
  FROM clicks GROUP BY 1, 2
), recent AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY timestamp DESC, count DESC, batch_time DESC) AS INTEGER) AS position
  FROM live WHERE source IS NOT NULL
), latest AS (
  SELECT source, count, timestamp FROM recent WHERE position = 1
)
"""

LIVE_COUNTS_STREAM_SQL = _LIVE_SQL + "SELECT batch_time, source, count, timestamp FROM live"

LATEST_ACTIVITY_SQL = _LIVE_SQL + "SELECT source, count, timestamp FROM latest"

RECENT_ACTIVITY_SQL = _LIVE_SQL + """
SELECT position, source, count, timestamp FROM recent WHERE source = 'other-google' AND position <= 100
"""

TRAILING_RANGE_SQL = _LIVE_SQL + """
SELECT l.batch_time, l.source, l.count, l.timestamp FROM live l
JOIN (SELECT source, max(timestamp) AS newest FROM live WHERE source IS NOT NULL GROUP BY 1) n ON l.source = n.source
WHERE l.timestamp >= n.newest - INTERVAL 20 MINUTE
"""

SERIES_POINTS_SQL = _LIVE_SQL + """
SELECT source,
       CAST(row_number() OVER (PARTITION BY source ORDER BY timestamp ASC, count ASC, batch_time ASC) AS INTEGER) AS position,
       epoch_ms(timestamp) AS epoch_ms, count
FROM recent WHERE position <= 100 AND source IN (SELECT source FROM referrers WHERE on_dashboard)
"""

LIVE_STORE_REFERENCE_KEYS_SQL = _LIVE_SQL + """
SELECT DISTINCT source, timestamp, count FROM live WHERE source IS NOT NULL
"""

LOOKUP_ANSWERS_HISTORY_SQL = _LIVE_SQL + """
SELECT r.request_id, a.position, a.source, a.count, a.timestamp
FROM lookup_requests r JOIN recent a ON 'other-' || r.typed_key = a.source
WHERE r.kind = 'history' AND a.position <= 100
"""

LOOKUP_ANSWERS_LATEST_SQL = _LIVE_SQL + """
SELECT r.request_id, a.source, a.count, a.timestamp
FROM lookup_requests r JOIN latest a ON 'other-' || r.typed_key = a.source
WHERE r.kind = 'latest'
"""

LIVE_COUNTS_COMPACTION_SQL = _LIVE_SQL + """
SELECT batch_time, source, count, timestamp, CAST(batch_time AS DATE) AS day FROM live
"""

RUNNING_SOURCE_TOTALS_SQL = CLICKS_SQL + """
SELECT prev_title AS source, count(*) AS count, max(timestamp) AS timestamp FROM clicks GROUP BY 1
"""


def windowed_sql(width: str, delay: str, unit: str) -> str:
    """Window counts, late clicks and the final watermark; ``unit`` truncates to the window."""
    return CLICKS_SQL + f"""
, batches AS (SELECT date_trunc('second', arrival_ts) AS batch_time, max(timestamp) AS newest FROM clicks GROUP BY 1)
, marks AS (
  SELECT batch_time,
         max(newest) OVER (ORDER BY batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {delay} AS watermark
  FROM batches
), classified AS (
  SELECT c.message_id, c.prev_title AS source, c.timestamp, m.batch_time, m.watermark,
         date_trunc('{unit}', c.timestamp) AS window_start,
         coalesce(date_trunc('{unit}', c.timestamp) + INTERVAL {width} <= m.watermark, false) AS late
  FROM clicks c JOIN marks m ON date_trunc('second', c.arrival_ts) = m.batch_time
), counts AS (
  SELECT source, window_start, count(*) AS count FROM classified WHERE NOT late GROUP BY 1, 2
), final_mark AS (SELECT max(timestamp) - INTERVAL {delay} AS mark FROM clicks)
"""


WINDOWED_COUNTS_STREAM_SQL = windowed_sql("1 SECOND", "5 SECOND", "second") + "SELECT * FROM counts"

WINDOWED_COUNTS_HOURLY_SQL = windowed_sql("1 HOUR", "10 MINUTE", "hour") + "SELECT * FROM counts"

WINDOWED_COUNTS_CLOSED_SQL = windowed_sql("1 SECOND", "5 SECOND", "second") + """
SELECT * FROM counts WHERE window_start + INTERVAL 1 SECOND <= (SELECT mark FROM final_mark)
"""

LATE_CLICKS_SQL = windowed_sql("1 SECOND", "5 SECOND", "second") + """
SELECT message_id, source, timestamp, batch_time, watermark FROM classified WHERE late
"""

TRAFFIC_BURSTS_SQL = windowed_sql("1 SECOND", "10 MINUTE", "second") + """
, kept AS (
  SELECT source, timestamp, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY source ORDER BY timestamp) >= INTERVAL 5 MINUTE, true) AS starts
  FROM classified WHERE watermark IS NULL OR timestamp > watermark
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY source ORDER BY timestamp) AS burst FROM kept
)
SELECT source, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS count FROM numbered GROUP BY source, burst
"""

ARCHIVE_STREAM_SQL = """
SELECT value, strftime(timezone('UTC', arrival_ts), '%Y%m%d%H') AS hour
FROM click_messages WHERE topic = 'clickstream' AND value IS NOT NULL
"""

ARCHIVE_SCAN_SQL = CLICKS_SQL + "SELECT prev_title, curr_title, type, timestamp FROM clicks"

STREAM_FANOUT_SQL = PAYLOAD_SQL + """
SELECT date_trunc('hour', arrival_ts) AS hour,
       CAST(count(value) AS BIGINT) AS archived,
       CAST(count(*) FILTER (WHERE is_object AND click_time IS NOT NULL) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE NOT is_object OR click_time IS NULL) AS BIGINT) AS rejected
FROM judged GROUP BY 1
"""


def archive_size_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic with size-rolled files and list the files written."""
    use_utc(spark)
    base = fresh_path(spark, "rolled_archive")
    query = arch.start_rolling_archive(stream_messages(spark, data_dir), f"{base}/files", f"{base}/checkpoint", every=None)
    drain(query)
    return arch.archive_files(spark, f"{base}/files")


def live_counts_processing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live count on a one-second processing-time trigger until the topic
    is drained, then stop; each micro-batch is counted alone."""
    use_utc(spark)
    base = fresh_path(spark, "processing_batches")
    query = live.start_processing_batches(stream_messages(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return live.read_processing_batches(spark, f"{base}/table")
