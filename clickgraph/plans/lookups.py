"""Queries of the lookup pages over the pair counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.operators import serving, traffic
from clickgraph.plans.common import CLICKS_SQL, clicks
from clickgraph.sources.tables import read_table

SOURCE_KEY = "google"


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.pair_counts(clicks(spark, data_dir))


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages the google referrer sends most clicks to."""
    typed = spark.createDataFrame([(SOURCE_KEY,)], "typed_key string")
    key = serving.referrer_key(typed, read_table(spark, data_dir, "referrers")).select(F.col("lookup_key").alias("key"))
    return serving.top_topics(_counts(spark, data_dir), key, k=10)


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The referrers sending the busiest page most clicks."""
    counts = _counts(spark, data_dir)
    return serving.top_sources(counts, serving.busiest_topic(counts), k=10)


def top_topics_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every referrer's ten most-clicked pages."""
    return serving.top_topics_per_source(_counts(spark, data_dir), k=10)


def top_sources_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's ten heaviest referrers."""
    return serving.top_sources_per_topic(_counts(spark, data_dir), k=10)


def pair_store_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The by-source store as a (source, count)-keyed store keeps it."""
    return serving.reference_pair_store(_counts(spark, data_dir))


def lookup_answers_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged source lookup."""
    requests = read_table(spark, data_dir, "lookup_requests")
    referrers = read_table(spark, data_dir, "referrers")
    return serving.answer_source_lookups(requests, referrers, _counts(spark, data_dir), k=10)


def lookup_answers_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged topic lookup."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return serving.answer_topic_lookups(requests, _counts(spark, data_dir), k=10)


def lookup_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored name most likely meant by each logged lookup that found nothing."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return serving.suggest_names(requests, read_table(spark, data_dir, "referrers"), _counts(spark, data_dir))


_COUNTS_SQL = CLICKS_SQL + """
, counts AS (SELECT prev_title AS source, curr_title AS topic, count(*) AS count FROM clicks GROUP BY 1, 2)
"""

TOP_TOPICS_SQL = _COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, topic ASC NULLS LAST) AS INTEGER) AS position,
       source, count, topic
FROM counts WHERE source = 'other-google' ORDER BY position LIMIT 10
"""

TOP_SOURCES_SQL = _COUNTS_SQL + """
, busiest AS (SELECT topic FROM counts WHERE topic IS NOT NULL GROUP BY topic
              ORDER BY sum(count) DESC, topic ASC LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, source ASC NULLS LAST) AS INTEGER) AS position,
       source, count, topic
FROM counts WHERE topic = (SELECT topic FROM busiest) ORDER BY position LIMIT 10
"""

TOP_TOPICS_PER_SOURCE_SQL = _COUNTS_SQL + """
SELECT source, position, topic, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, topic ASC NULLS LAST) AS INTEGER) AS position
  FROM counts WHERE source IS NOT NULL) WHERE position <= 10
"""

TOP_SOURCES_PER_TOPIC_SQL = _COUNTS_SQL + """
SELECT topic, position, source, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY count DESC, source ASC NULLS LAST) AS INTEGER) AS position
  FROM counts WHERE topic IS NOT NULL) WHERE position <= 10
"""

LOOKUP_ANSWERS_SOURCE_SQL = _COUNTS_SQL + """
, answers AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, topic ASC NULLS LAST) AS INTEGER) AS position
  FROM counts WHERE source IS NOT NULL
), keyed AS (
  SELECT request_id,
         CASE WHEN typed_key IN (SELECT short_name FROM referrers WHERE on_dashboard)
              THEN 'other-' || typed_key ELSE typed_key END AS lookup_key
  FROM lookup_requests WHERE kind = 'source'
)
SELECT k.request_id, a.position, a.source, a.topic, a.count
FROM keyed k JOIN answers a ON k.lookup_key = a.source WHERE a.position <= 10
"""

LOOKUP_ANSWERS_TOPIC_SQL = _COUNTS_SQL + """
, answers AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY count DESC, source ASC NULLS LAST) AS INTEGER) AS position
  FROM counts WHERE topic IS NOT NULL
)
SELECT r.request_id, a.position, a.source, a.topic, a.count
FROM lookup_requests r JOIN answers a ON r.typed_key = a.topic
WHERE r.kind = 'topic' AND a.position <= 10
"""

LOOKUP_SUGGESTIONS_SQL = _COUNTS_SQL + """
, names AS (
  SELECT 'source' AS kind, source AS name, sum(count) AS clicks FROM counts WHERE source IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'topic', topic, sum(count) FROM counts WHERE topic IS NOT NULL GROUP BY ALL
), called AS (
  SELECT *, name AS text FROM names
  UNION ALL SELECT n.*, r.short_name FROM names n JOIN referrers r ON n.kind = 'source' AND n.name = r.source
), best AS (
  SELECT kind, lower(trim(replace(text, '_', ' '), ' ')) AS plain, name, clicks,
         row_number() OVER (PARTITION BY kind, lower(trim(replace(text, '_', ' '), ' ')) ORDER BY clicks DESC, name) AS place
  FROM called
), asked AS (
  SELECT *, CASE WHEN kind = 'source' AND typed_key IN (SELECT short_name FROM referrers WHERE on_dashboard)
                 THEN 'other-' || typed_key ELSE typed_key END AS lookup_key
  FROM lookup_requests WHERE kind IN ('source', 'topic') AND typed_key IS NOT NULL
)
SELECT a.request_id, a.kind, a.typed_key, b.name AS suggestion, CAST(b.clicks AS BIGINT) AS count
FROM asked a LEFT JOIN best b ON b.kind = a.kind AND b.place = 1 AND b.plain = lower(trim(replace(a.typed_key, '_', ' '), ' '))
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.kind = a.kind AND n.name = a.lookup_key)
"""
