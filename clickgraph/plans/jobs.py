"""The batch jobs end to end: archive in, stores and rank history out.

Each job takes the archive by folder pattern and its output locations, so it
runs the same on a cluster as in a check. The query functions below archive a
data folder's click topic first, then run the job on that archive.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.operators import pagerank as pr, serving, traffic
from clickgraph.operators.clicks import decode_clicks
from clickgraph.operators.topk import top_k_per_key
from clickgraph.plans.common import CLICKS_SQL, clicks as clicks_of, closed_graph_sql, pagerank_sql
from clickgraph.plans.live import run_archive_job
from clickgraph.session import fresh_path, use_utc
from clickgraph.sources import dump, stores
from clickgraph.sources.tables import read_messages, read_table, stored
from clickgraph.streaming.archive import archive_pattern, scan_archive

RUN_DATE = dt.date(2017, 2, 9)
SPLIT_TIME = dt.datetime(2017, 2, 8, tzinfo=dt.timezone.utc)
REFRESH_TIME = dt.datetime(2017, 2, 8, 23, tzinfo=dt.timezone.utc)
DUMP_MONTH = "2017-02"
#: Logged runs that are ranked together; each adds a column to the links.
RUNS_AT_ONCE = 8


def top_pairs_job(spark: SparkSession, archive: str, by_source: str, by_topic: str, k: int = 10) -> None:
    """Count clicks per pair over the archive, keep the top k and replace both stores."""
    counts = traffic.pair_counts(scan_archive(spark, archive))
    top = traffic.top_pairs(counts, k).select("source", "topic", "count").persist(StorageLevel.MEMORY_AND_DISK)
    stores.write_by_source(top, by_source)
    stores.write_by_topic(top, by_topic)
    top.unpersist()


def pair_store_job(spark: SparkSession, archive: str, by_source: str, by_topic: str) -> None:
    """Store every pair count in both layouts. The counts are checkpointed once
    to the shared folder, so both writes read the same materialised rows."""
    counts = traffic.pair_counts(scan_archive(spark, archive)).checkpoint(eager=True)
    stores.write_by_source(counts, by_source)
    stores.write_by_topic(counts, by_topic)


def rank_job(spark: SparkSession, archive: str, history: str, run_date, iterations: int = 10, k: int = 100) -> None:
    """Rank pages by clicks over the archive and replace ``run_date`` in the history."""
    clicks = scan_archive(spark, archive).where("prev_title IS NOT NULL AND curr_title IS NOT NULL")
    ranks = pr.rank_graphs(clicks.select("prev_title", "curr_title", F.lit(1).alias("rank")), {"rank": iterations})
    stores.write_rank_snapshot(pr.rank_snapshot(ranks, run_date, k), history, run_date)


def pair_dump_job(spark: SparkSession, archive: str, known: DataFrame, dumps: str, month: str) -> None:
    """Count a month's clicks in the archive and write them as its pair dump; ``known`` is an earlier dump."""
    dump.write_monthly_dump(traffic.monthly_pairs(scan_archive(spark, archive), known, month), dumps, month)


def refresh_ranks_job(edges: DataFrame, ranks: str, version: int) -> None:
    """Bring the stored ranks up to date with the click edges; version 1 ranks them anew."""
    spark = edges.sparkSession
    before = stores.read_ranks(spark, ranks, version - 1).select("topic", "rank") if version > 1 else None
    settled = stored(pr.settle_click_ranks(edges, before), "settled-ranks")
    before = settled.select("topic", F.lit(None).cast("double").alias("previous_rank")) if before is None else before.toDF("topic", "previous_rank")
    stores.write_ranks(settled.join(before, "topic", "left").select("topic", "previous_rank", "rank"), ranks, version)


def batch_top_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-pairs job twice on the archived topic; the by-source store read back."""
    archive = archive_pattern(run_archive_job(spark, data_dir))
    base = fresh_path(spark, "pair_stores")
    for _ in range(2):
        top_pairs_job(spark, archive, f"{base}/by_source", f"{base}/by_topic")
    return stores.read_pair_store(spark, f"{base}/by_source")


def pair_count_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every pair count in both layouts; the by-topic store read back."""
    archive = archive_pattern(run_archive_job(spark, data_dir))
    base = fresh_path(spark, "pair_stores")
    pair_store_job(spark, archive, f"{base}/by_source", f"{base}/by_topic")
    return stores.read_pair_store(spark, f"{base}/by_topic")


def click_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job twice for one date; that date's history read back."""
    archive = archive_pattern(run_archive_job(spark, data_dir))
    history = fresh_path(spark, "rank_history")
    for _ in range(2):
        rank_job(spark, archive, history, RUN_DATE, iterations=10)
    rows = stores.read_rank_history(spark, history)
    return rows.where(F.col("date") == F.lit(RUN_DATE)).select("topic", "rank", "date")


def build_pair_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month's pair dump from the archive twice; the dump read back."""
    archive, dumps = archive_pattern(run_archive_job(spark, data_dir)), fresh_path(spark, "dumps")
    for _ in range(2):
        pair_dump_job(spark, archive, read_table(spark, data_dir, "pair_dump"), dumps, DUMP_MONTH)
    return dump.read_monthly_dump(spark, dumps, DUMP_MONTH)


def traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the traffic report; the report read back."""
    report = traffic.traffic_report(clicks_of(spark, data_dir))
    path = fresh_path(spark, "traffic-report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def rank_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the clicks from before the last hour, then refresh the ranks with those of that hour."""
    clicks = clicks_of(spark, data_dir, keep=["arrival_ts"]).withColumn("early", F.col("arrival_ts") < F.lit(REFRESH_TIME))
    ends = clicks.where("prev_title IS NOT NULL AND curr_title IS NOT NULL").groupBy("prev_title", "curr_title")
    edges = stored(ends.agg(F.count_if("early").alias("early"), F.count("*").alias("n")), "click-edges")
    ranks = fresh_path(spark, "ranks")
    refresh_ranks_job(edges.where("early > 0").select("prev_title", "curr_title", F.col("early").alias("n")), ranks, 1)
    refresh_ranks_job(edges.drop("early"), ranks, 2)
    return stores.read_ranks(spark, ranks, 2)


def replay_rank_runs(spark: SparkSession, messages: DataFrame, runs: DataFrame, history: str, k: int = 100) -> None:
    """Replay the logged ranking runs into the rank history.

    Every run ranks the clicks that arrived before its cutoff with its own
    step count. Runs are ranked together, a few at a time; their
    snapshots are then written in run order, each replacing its date, so a
    later run on a date replaces the earlier one. The run log (one row per
    run) is read on the driver to set the cutoffs and the loop length.
    """
    log = runs.select("run_id", "run_date", "cutoff_ts", "iterations").orderBy("run_id").collect()
    clicks = decode_clicks(messages, keep=["arrival_ts"]).where("prev_title IS NOT NULL AND curr_title IS NOT NULL")
    if len(log) > RUNS_AT_ONCE:
        clicks = stored(clicks, "clicks")
    for first in range(0, len(log), RUNS_AT_ONCE):
        some = {f"run_{run['run_id']}": run for run in log[first : first + RUNS_AT_ONCE]}
        counted = [(F.col("arrival_ts") < F.lit(run["cutoff_ts"])).cast("int").alias(name) for name, run in some.items()]
        ranks = pr.rank_graphs(clicks.select("prev_title", "curr_title", *counted), {name: int(run["iterations"]) for name, run in some.items()})
        rows = [F.struct(F.lit(run["run_id"]).cast("long").alias("run_id"), F.col(name).alias("rank")) for name, run in some.items()]
        by_run = ranks.select("topic", F.inline(F.array(*rows))).where("rank IS NOT NULL")
        snaps = stored(top_k_per_key(by_run, ["run_id"], serving.rank_order(), k).select("topic", "rank", "run_id"), "rank-snapshots")
        for run in some.values():
            stores.write_rank_snapshot(snaps.where(F.col("run_id") == F.lit(run["run_id"])), history, run["run_date"])


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged ranking runs into a fresh history and read it back."""
    use_utc(spark)
    history = fresh_path(spark, "rank_history")
    runs = read_table(spark, data_dir, "rank_runs").select("run_id", "run_date", "cutoff_ts", "iterations")
    replay_rank_runs(spark, read_messages(spark, data_dir), runs, history)
    return stores.read_rank_history(spark, history, extra="run_id bigint")


def rank_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank history after replaying every logged run."""
    return rank_history(spark, data_dir).select("date", "topic", "rank", "run_id")


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-ranked pages of one day of the replayed history."""
    return serving.top_ranked(rank_history(spark, data_dir), "2017-02-08", k=10)


def rank_store_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history as a (date, rank)-keyed store keeps it."""
    return serving.reference_rank_store(rank_history(spark, data_dir)).select("date", "rank", "topic")


def lookup_answers_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged ranking lookup."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return serving.answer_date_lookups(requests, rank_history(spark, data_dir), k=10)


def pair_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing store from clicks that arrived before the split, then the later
    clicks' counts merged in twice (the second merge changes nothing)."""
    use_utc(spark)
    clicks = decode_clicks(read_messages(spark, data_dir), keep=["arrival_ts"]).persist(StorageLevel.MEMORY_AND_DISK)
    before = F.col("arrival_ts") < F.lit(SPLIT_TIME)
    existing = traffic.pair_counts(clicks.where(before))
    updates = traffic.pair_counts(clicks.where(~before))
    path = fresh_path(spark, "pair_store")
    stores.create_pair_store(existing, path)
    for version in (1, 2):
        stores.upsert_pairs(path, updates, version)
    clicks.unpersist()
    return stores.read_merged_store(spark, path).select("source", "topic", "count", "from_update")


_COUNTS_SQL = CLICKS_SQL + """
, counts AS (SELECT prev_title AS source, curr_title AS topic, count(*) AS count FROM clicks GROUP BY 1, 2)
"""

BATCH_TOP_PAIRS_JOB_SQL = _COUNTS_SQL + """
SELECT source, topic, count FROM counts
ORDER BY count DESC, source ASC NULLS LAST, topic ASC NULLS LAST LIMIT 10
"""

PAIR_COUNT_STORE_JOB_SQL = _COUNTS_SQL + "SELECT source, topic, count FROM counts"

_CLICK_GRAPH_SQL = closed_graph_sql(CLICKS_SQL + """
, edges AS (SELECT prev_title, curr_title, count(*) AS n FROM clicks
            WHERE prev_title IS NOT NULL AND curr_title IS NOT NULL GROUP BY 1, 2)
""")

CLICK_PAGERANK_JOB_SQL = pagerank_sql(_CLICK_GRAPH_SQL, 10) + """
SELECT topic, rank, DATE '2017-02-09' AS date FROM ranks WHERE i = 10
ORDER BY round(rank, 6) DESC, topic ASC LIMIT 100
"""

_RUNS_SQL = "WITH RECURSIVE" + CLICKS_SQL.replace("WITH ", "", 1) + """
, run_edges AS (
  SELECT r.run_id, c.prev_title, c.curr_title, count(*) AS n
  FROM rank_runs r JOIN clicks c ON c.arrival_ts < timezone('UTC', r.cutoff_ts)
  WHERE c.prev_title IS NOT NULL AND c.curr_title IS NOT NULL GROUP BY 1, 2, 3
), run_closed AS (
  SELECT run_id, prev_title, curr_title, n FROM run_edges
  UNION ALL SELECT DISTINCT e.run_id, e.curr_title, e.curr_title, 1 FROM run_edges e
    WHERE NOT EXISTS (SELECT 1 FROM run_edges x WHERE x.run_id = e.run_id AND x.prev_title = e.curr_title)
  UNION ALL SELECT DISTINCT e.run_id, e.prev_title, e.prev_title, 0 FROM run_edges e
    WHERE NOT EXISTS (SELECT 1 FROM run_edges x WHERE x.run_id = e.run_id AND x.curr_title = e.prev_title)
), run_weights AS (
  SELECT run_id, prev_title, curr_title, n::DOUBLE / sum(n) OVER (PARTITION BY run_id, prev_title) AS weight
  FROM run_closed
), ranks(run_id, i, topic, rank) AS (
  SELECT DISTINCT run_id, 0, prev_title, 1.0::DOUBLE FROM run_weights
  UNION ALL
  SELECT r.run_id, r.i + 1, w.curr_title, 0.15 + 0.85 * sum(w.weight * r.rank)
  FROM ranks r JOIN run_weights w ON r.run_id = w.run_id AND r.topic = w.prev_title
  JOIN rank_runs rr ON rr.run_id = r.run_id
  WHERE r.i < rr.iterations GROUP BY r.run_id, r.i, w.curr_title
), final AS (
  SELECT k.run_id, k.topic, k.rank, rr.run_date AS date FROM ranks k JOIN rank_runs rr ON rr.run_id = k.run_id
  WHERE k.i = rr.iterations
), snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round(rank, 6) DESC, topic ASC) AS pos FROM final)
  WHERE pos <= 100
), history AS (
  SELECT date, topic, rank, run_id FROM snap
  WHERE run_id = (SELECT max(run_id) FROM rank_runs x WHERE x.run_date = snap.date)
)
"""

RANK_HISTORY_RUNS_SQL = _RUNS_SQL + "SELECT date, topic, rank, CAST(run_id AS BIGINT) AS run_id FROM history"

TOP_RANKED_SQL = _RUNS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY round(rank, 6) DESC, topic ASC) AS INTEGER) AS position, date, rank, topic
FROM history WHERE date = DATE '2017-02-08' ORDER BY position LIMIT 10
"""

LOOKUP_ANSWERS_DATE_SQL = _RUNS_SQL + """
, answers AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY round(rank, 6) DESC, topic ASC) AS INTEGER) AS position
  FROM history
), asked AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(typed_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(typed_key, '%Y-%m-%d') AS DATE) END AS day
  FROM lookup_requests WHERE kind = 'date'
)
SELECT a.request_id, b.position, b.date, b.rank, b.topic
FROM asked a JOIN answers b ON a.day = b.date WHERE b.position <= 10
"""

PAIR_STORE_UPSERT_SQL = _COUNTS_SQL.replace("FROM clicks GROUP BY 1, 2)", "FROM clicks GROUP BY 1, 2)", 1) + """
, before AS (SELECT prev_title AS source, curr_title AS topic, count(*) AS count FROM clicks
             WHERE arrival_ts < TIMESTAMP '2017-02-08 00:00:00' GROUP BY 1, 2)
, after AS (SELECT prev_title AS source, curr_title AS topic, count(*) AS count FROM clicks
            WHERE arrival_ts >= TIMESTAMP '2017-02-08 00:00:00' GROUP BY 1, 2)
SELECT source, topic, count, true AS from_update FROM after
UNION ALL
SELECT b.source, b.topic, b.count, false FROM before b
WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.source IS NOT DISTINCT FROM b.source
                                           AND a.topic IS NOT DISTINCT FROM b.topic)
"""

BUILD_PAIR_DUMP_SQL = CLICKS_SQL + """
, ids AS (
  SELECT title, min(id) AS id FROM (
    SELECT prev_title AS title, prev_id AS id FROM pair_dump UNION ALL SELECT curr_title, curr_id FROM pair_dump
  ) GROUP BY title
), pairs AS (
  SELECT prev_title, curr_title, type, count(*) AS n FROM clicks
  WHERE prev_title IS NOT NULL AND curr_title IS NOT NULL AND type IS NOT NULL
    AND timestamp >= TIMESTAMP '2017-02-01' AND timestamp < TIMESTAMP '2017-03-01'
  GROUP BY ALL
)
SELECT p.id AS prev_id, CASE WHEN type <> 'redlink' THEN c.id END AS curr_id, n, prev_title, curr_title, type
FROM pairs LEFT JOIN ids p ON p.title = prev_title LEFT JOIN ids c ON c.title = curr_title
"""

TRAFFIC_REPORT_JOB_SQL = CLICKS_SQL + ", levels AS (" + " UNION ALL ".join(
    f"SELECT '{period}' AS period, {by_type} AS by_type, {by_source} AS by_source, {start} AS start,"
    f" {'type' if by_type else 'NULL'} AS type, {'prev_title' if by_source else 'NULL'} AS source, curr_title FROM clicks"
    for period, start in (("hour", "date_trunc('hour', timestamp)"), ("day", "date_trunc('day', timestamp)::TIMESTAMP"), ("all", "NULL"))
    for by_type in (True, False)
    for by_source in (True, False)
) + """)
SELECT period, by_type, by_source, start, type, source, count(*) AS count, count(DISTINCT curr_title) AS pages
FROM levels GROUP BY ALL
"""
