"""Inputs shared by the query plans: decoded clicks and dump edges of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgraph.operators.clicks import decode_clicks
from clickgraph.operators.graph import closed_graph, edge_weights, transition_weights
from clickgraph.session import use_utc
from clickgraph.sources.dump import read_pairs_table
from clickgraph.sources.tables import read_messages, table_path


def clicks(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Decoded clicks of the click topic (good payloads only)."""
    use_utc(spark)
    return decode_clicks(read_messages(spark, data_dir), keep=keep)


def dump_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair dump's pair columns."""
    use_utc(spark)
    return read_pairs_table(spark, table_path(data_dir, "pair_dump"))


def dump_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump edges: usable rows merged per pair."""
    return edge_weights(dump_pairs(spark, data_dir))


def dump_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition weights of the closed dump graph."""
    return transition_weights(closed_graph(dump_edges(spark, data_dir)))


# Reference SQL (DuckDB dialect) over the raw tables, used to check the Spark
# plans. CLICKS_SQL states the decoding rule: a strict JSON object whose
# timestamp is yyyy-MM-dd HH:mm:ss text naming a real time; arrival times are
# taken as UTC wall-clock values.
PAYLOAD_SQL = """
WITH msg AS (
  SELECT message_id, timezone('UTC', arrival_ts) AS arrival_ts, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT'
              ELSE false END AS is_object
  FROM click_messages WHERE topic = 'clickstream'
), parsed AS (
  SELECT *,
         CASE WHEN is_object AND json_type(value, '$.timestamp') = 'VARCHAR'
              THEN json_extract_string(value, '$.timestamp') END AS ts_text
  FROM msg
), judged AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS click_time
  FROM parsed
)
"""

CLICKS_SQL = PAYLOAD_SQL + """
, clicks AS (
  SELECT message_id, arrival_ts,
         json_extract_string(value, '$.prev_title') AS prev_title,
         json_extract_string(value, '$.curr_title') AS curr_title,
         json_extract_string(value, '$.type') AS type,
         click_time AS timestamp
  FROM judged WHERE is_object AND click_time IS NOT NULL
)
"""

DUMP_EDGES_SQL = """
WITH edges AS (
  SELECT prev_title, curr_title, CAST(sum(n) AS BIGINT) AS n FROM pair_dump
  WHERE prev_title IS NOT NULL AND curr_title IS NOT NULL AND n IS NOT NULL AND n > 0
  GROUP BY prev_title, curr_title
)
"""


def closed_graph_sql(edges_sql: str) -> str:
    """Closed graph and weights over an ``edges`` CTE."""
    return edges_sql + """
, closed AS (
  SELECT prev_title, curr_title, n FROM edges
  UNION ALL SELECT DISTINCT curr_title, curr_title, 1 FROM edges
    WHERE curr_title NOT IN (SELECT prev_title FROM edges)
  UNION ALL SELECT DISTINCT prev_title, prev_title, 0 FROM edges
    WHERE prev_title NOT IN (SELECT curr_title FROM edges)
), weights AS (
  SELECT prev_title, curr_title, n::DOUBLE / sum(n) OVER (PARTITION BY prev_title) AS weight FROM closed
)
"""


def pagerank_sql(graph_sql: str, iterations: int) -> str:
    """Ranks after a number of steps, by a recursive CTE over ``weights``."""
    return graph_sql.replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, ranks(i, topic, rank) AS (
  SELECT DISTINCT 0, prev_title, 1.0::DOUBLE FROM weights
  UNION ALL
  SELECT i + 1, w.curr_title, 0.15 + 0.85 * sum(w.weight * r.rank)
  FROM ranks r JOIN weights w ON r.topic = w.prev_title
  WHERE i < {int(iterations)} GROUP BY i, w.curr_title
)
"""
