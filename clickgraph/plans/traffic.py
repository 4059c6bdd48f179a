"""Queries over decoded clicks: decode, quarantine, pair counts and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgraph.operators import traffic
from clickgraph.operators.clicks import rejected_payloads as reject_messages
from clickgraph.plans.common import CLICKS_SQL, PAYLOAD_SQL, clicks
from clickgraph.session import fresh_path, use_utc
from clickgraph.sources.tables import read_messages


def decode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good payloads of the click topic as typed clicks."""
    return clicks(spark, data_dir)


def rejected_payloads(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Payloads that do not decode, with the reason, written to a quarantine folder and read back."""
    use_utc(spark)
    path = quarantine or fresh_path(spark, "quarantine")
    reject_messages(read_messages(spark, data_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("message_id", "value", "reason")


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per referrer and page."""
    return traffic.pair_counts(clicks(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-clicked referrer-to-page pairs."""
    return traffic.top_pairs(traffic.pair_counts(clicks(spark, data_dir)), k=10)


def source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click count and latest click time per referrer."""
    return traffic.source_activity(clicks(spark, data_dir))


def click_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted edges from clicks, each click weighing one."""
    return traffic.click_edges(clicks(spark, data_dir))


def hourly_referrer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referrer's clicks and share of all clicks per hour of click time."""
    return traffic.hourly_referrer_share(clicks(spark, data_dir))


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest pairs from a bounded-memory sketch."""
    return traffic.approx_top_pairs(clicks(spark, data_dir), k=10, eps=1e-4)


DECODE_CLICKS_SQL = CLICKS_SQL + """
SELECT message_id, prev_title, curr_title, type, timestamp FROM clicks
"""

REJECTED_PAYLOADS_SQL = PAYLOAD_SQL + """
SELECT message_id, value,
       CASE WHEN NOT is_object THEN 'not_object' ELSE 'bad_timestamp' END AS reason
FROM judged WHERE NOT is_object OR click_time IS NULL
"""

PAIR_COUNTS_SQL = CLICKS_SQL + """
SELECT prev_title AS source, curr_title AS topic, count(*) AS count FROM clicks GROUP BY 1, 2
"""

TOP_PAIRS_SQL = CLICKS_SQL + """
, counts AS (SELECT prev_title AS source, curr_title AS topic, count(*) AS count FROM clicks GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, source ASC NULLS LAST, topic ASC NULLS LAST) AS INTEGER) AS position,
       source, topic, count
FROM counts ORDER BY position LIMIT 10
"""

SOURCE_ACTIVITY_SQL = CLICKS_SQL + """
SELECT prev_title AS source, count(*) AS count, max(timestamp) AS timestamp FROM clicks GROUP BY 1
"""

CLICK_EDGES_SQL = CLICKS_SQL + """
SELECT prev_title, curr_title, count(*) AS n FROM clicks
WHERE prev_title IS NOT NULL AND curr_title IS NOT NULL GROUP BY 1, 2
"""

HOURLY_REFERRER_SHARE_SQL = CLICKS_SQL + """
, per_source AS (SELECT date_trunc('hour', timestamp) AS hour, prev_title AS source, count(*) AS clicks
                 FROM clicks GROUP BY 1, 2)
SELECT hour, source, clicks, clicks::DOUBLE / sum(clicks) OVER (PARTITION BY hour) AS share FROM per_source
"""
