"""Every query with reference SQL, against DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from clickgraph.plans import graph, ingest, insights, jobs, live, lookups, traffic

TABLES = ["click_messages", "pair_dump", "lookup_requests", "referrers", "rank_runs"]

CASES = {
    "decode_clicks": (traffic.decode_clicks, traffic.DECODE_CLICKS_SQL),
    "rejected_payloads": (traffic.rejected_payloads, traffic.REJECTED_PAYLOADS_SQL),
    "pair_counts": (traffic.pair_counts, traffic.PAIR_COUNTS_SQL),
    "top_pairs": (traffic.top_pairs, traffic.TOP_PAIRS_SQL),
    "source_activity": (traffic.source_activity, traffic.SOURCE_ACTIVITY_SQL),
    "click_edges": (traffic.click_edges, traffic.CLICK_EDGES_SQL),
    "hourly_referrer_share": (traffic.hourly_referrer_share, traffic.HOURLY_REFERRER_SHARE_SQL),
    "edge_weights": (graph.edge_weights, graph.EDGE_WEIGHTS_SQL),
    "dead_ends": (graph.dead_ends, graph.DEAD_ENDS_SQL),
    "entry_points": (graph.entry_points, graph.ENTRY_POINTS_SQL),
    "graph_vertices": (graph.graph_vertices, graph.GRAPH_VERTICES_SQL),
    "closed_graph": (graph.closed_graph, graph.CLOSED_GRAPH_SQL),
    "transition_weights": (graph.transition_weights, graph.TRANSITION_WEIGHTS_SQL),
    "initial_ranks": (graph.initial_ranks, graph.INITIAL_RANKS_SQL),
    "rank_inflow": (graph.rank_inflow, graph.RANK_INFLOW_SQL),
    "rank_step": (graph.rank_step, graph.RANK_STEP_SQL),
    "pagerank": (graph.pagerank, graph.PAGERANK_SQL),
    "rank_snapshot": (graph.rank_snapshot, graph.RANK_SNAPSHOT_SQL),
    "click_pagerank": (graph.click_pagerank, graph.CLICK_PAGERANK_SQL),
    "dump_pairs_by_name": (ingest.dump_pairs_by_name, ingest.DUMP_PAIRS_BY_NAME_SQL),
    "heaviest_pairs": (ingest.heaviest_pairs, ingest.HEAVIEST_PAIRS_SQL),
    "heaviest_pairs_csv_roundtrip": (ingest.heaviest_pairs_csv_roundtrip, ingest.HEAVIEST_PAIRS_CSV_ROUNDTRIP_SQL),
    "referrer_key": (ingest.referrer_key, ingest.REFERRER_KEY_SQL),
    "top_topics": (lookups.top_topics, lookups.TOP_TOPICS_SQL),
    "top_sources": (lookups.top_sources, lookups.TOP_SOURCES_SQL),
    "top_topics_per_source": (lookups.top_topics_per_source, lookups.TOP_TOPICS_PER_SOURCE_SQL),
    "top_sources_per_topic": (lookups.top_sources_per_topic, lookups.TOP_SOURCES_PER_TOPIC_SQL),
    "lookup_answers_source": (lookups.lookup_answers_source, lookups.LOOKUP_ANSWERS_SOURCE_SQL),
    "lookup_answers_topic": (lookups.lookup_answers_topic, lookups.LOOKUP_ANSWERS_TOPIC_SQL),
    "live_counts_stream": (live.live_counts_stream, live.LIVE_COUNTS_STREAM_SQL),
    "latest_activity": (live.latest_activity, live.LATEST_ACTIVITY_SQL),
    "recent_activity": (live.recent_activity, live.RECENT_ACTIVITY_SQL),
    "trailing_range": (live.trailing_range, live.TRAILING_RANGE_SQL),
    "series_points": (live.series_points, live.SERIES_POINTS_SQL),
    "live_store_reference_keys": (live.live_store_reference_keys, live.LIVE_STORE_REFERENCE_KEYS_SQL),
    "lookup_answers_history": (live.lookup_answers_history, live.LOOKUP_ANSWERS_HISTORY_SQL),
    "lookup_answers_latest": (live.lookup_answers_latest, live.LOOKUP_ANSWERS_LATEST_SQL),
    "live_counts_compaction": (live.live_counts_compaction, live.LIVE_COUNTS_COMPACTION_SQL),
    "windowed_counts_stream": (live.windowed_counts_stream, live.WINDOWED_COUNTS_STREAM_SQL),
    "windowed_counts_hourly": (live.windowed_counts_hourly, live.WINDOWED_COUNTS_HOURLY_SQL),
    "windowed_counts_closed": (live.windowed_counts_closed, live.WINDOWED_COUNTS_CLOSED_SQL),
    "late_clicks": (live.late_clicks, live.LATE_CLICKS_SQL),
    "running_source_totals": (live.running_source_totals, live.RUNNING_SOURCE_TOTALS_SQL),
    "archive_stream": (live.archive_stream, live.ARCHIVE_STREAM_SQL),
    "archive_scan": (live.archive_scan, live.ARCHIVE_SCAN_SQL),
    "stream_fanout": (live.stream_fanout, live.STREAM_FANOUT_SQL),
    "batch_top_pairs_job": (jobs.batch_top_pairs_job, jobs.BATCH_TOP_PAIRS_JOB_SQL),
    "pair_count_store_job": (jobs.pair_count_store_job, jobs.PAIR_COUNT_STORE_JOB_SQL),
    "click_pagerank_job": (jobs.click_pagerank_job, jobs.CLICK_PAGERANK_JOB_SQL),
    "rank_history_runs": (jobs.rank_history_runs, jobs.RANK_HISTORY_RUNS_SQL),
    "top_ranked": (jobs.top_ranked, jobs.TOP_RANKED_SQL),
    "lookup_answers_date": (jobs.lookup_answers_date, jobs.LOOKUP_ANSWERS_DATE_SQL),
    "pair_store_upsert": (jobs.pair_store_upsert, jobs.PAIR_STORE_UPSERT_SQL),
    "build_pair_dump": (jobs.build_pair_dump, jobs.BUILD_PAIR_DUMP_SQL),
    "traffic_report_job": (jobs.traffic_report_job, jobs.TRAFFIC_REPORT_JOB_SQL),
    "lookup_suggestions": (lookups.lookup_suggestions, lookups.LOOKUP_SUGGESTIONS_SQL),
    "traffic_bursts": (live.traffic_bursts, live.TRAFFIC_BURSTS_SQL),
    "traffic_shifts": (insights.traffic_shifts, insights.TRAFFIC_SHIFTS_SQL),
    "reader_origins": (insights.reader_origins, insights.READER_ORIGINS_SQL),
    "page_circles": (insights.page_circles, insights.PAGE_CIRCLES_SQL),
}


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v.item() if hasattr(v, "item") else v


def _rows(df):
    rows = [tuple(_value(v) for v in rec) for rec in df.itertuples(index=False)]
    key = lambda r: tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0)) for x in r)
    return sorted(rows, key=key)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    folder = os.path.join(data_root, "sf0.001")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, small_dir, name):
    query, sql = CASES[name]
    got_df = query(spark, small_dir).toPandas()
    want_df = duck.execute(sql).df()
    assert list(got_df.columns) == list(want_df.columns)
    got, want = _rows(got_df), _rows(want_df)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-12)
            else:
                assert x == y
