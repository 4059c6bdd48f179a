"""Queries of the ingest side: the pair dump, its heaviest rows as CSV, and
the click payloads sent to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.functions.payload import encode_payload
from clickgraph.operators import serving
from clickgraph.operators.sampling import sample_clicks as draw
from clickgraph.operators.traffic import heaviest_pairs as top_rows
from clickgraph.plans.common import dump_pairs
from clickgraph.session import fresh_path, use_utc
from clickgraph.sources import dump, topic
from clickgraph.sources.tables import read_table

POOL_SIZE = 1000
DRAWS = 3_000_000
SEED = 42
SEND_TIME = "2017-02-07 16:34:48"


def dump_pairs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair dump's four pair columns, picked by name."""
    return dump_pairs(spark, data_dir)


def heaviest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 dump rows with the largest count, with their position."""
    return top_rows(dump_pairs(spark, data_dir), k=POOL_SIZE)


def heaviest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest rows, also written as one headed CSV file."""
    rows = heaviest(spark, data_dir)
    dump.write_pairs_csv(rows.orderBy("position"), fresh_path(spark, "heaviest_csv"))
    return rows


def heaviest_pairs_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest rows written as headed CSV and read back."""
    path = fresh_path(spark, "heaviest_csv")
    dump.write_pairs_csv(heaviest(spark, data_dir), path)
    return dump.read_pairs_csv(spark, path)


def encode(rows: DataFrame, at: str | None = None) -> DataFrame:
    """Rows with their payload; ``at`` is the send time, the current time if None."""
    stamp = F.lit(at) if at is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    return rows.select(
        "prev_title",
        "curr_title",
        "type",
        encode_payload(F.col("prev_title"), F.col("curr_title"), F.col("type"), stamp).alias("value"),
    )


def encode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest rows with their JSON payload, stamped with a fixed send time."""
    use_utc(spark)
    return encode(heaviest(spark, data_dir), at=SEND_TIME)


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the encoded heaviest pairs to a folder topic and read the topic back."""
    path = fresh_path(spark, "topic")
    topic.publish(encode_clicks(spark, data_dir).select("value"), "clickstream", path=path)
    return topic.read_published(spark, path, "clickstream")


def sample_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three million clicks drawn uniformly from the heaviest rows."""
    pool = heaviest(spark, data_dir).persist()
    size = pool.count()
    out = draw(spark, pool, DRAWS, SEED, size) if size else pool.select("position", "prev_title", "curr_title", "type")
    return out.select("position", "prev_title", "curr_title", "type")


def referrer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged source lookups with the stored source name each one looks up."""
    requests = read_table(spark, data_dir, "lookup_requests").where(F.col("kind") == "source")
    keyed = serving.referrer_key(requests, read_table(spark, data_dir, "referrers"))
    return keyed.select("request_id", "typed_key", "lookup_key")


DUMP_PAIRS_BY_NAME_SQL = "SELECT prev_title, curr_title, n, type FROM pair_dump"

HEAVIEST_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC NULLS LAST, prev_title ASC NULLS LAST,
                                      curr_title ASC NULLS LAST, type ASC NULLS LAST) AS INTEGER) AS position,
       prev_title, curr_title, n, type
FROM pair_dump ORDER BY position LIMIT 1000
"""

HEAVIEST_PAIRS_CSV_ROUNDTRIP_SQL = """
SELECT prev_title, curr_title, n, type FROM pair_dump
ORDER BY n DESC NULLS LAST, prev_title ASC NULLS LAST, curr_title ASC NULLS LAST, type ASC NULLS LAST LIMIT 1000
"""

REFERRER_KEY_SQL = """
SELECT r.request_id, r.typed_key,
       CASE WHEN r.typed_key IN (SELECT short_name FROM referrers WHERE on_dashboard)
            THEN 'other-' || r.typed_key ELSE r.typed_key END AS lookup_key
FROM lookup_requests r WHERE r.kind = 'source'
"""
