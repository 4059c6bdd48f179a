"""Laws of the queries without reference SQL, on the small tables with nulls,
repeated rows and repeated keys."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickgraph.operators import traffic
from clickgraph.plans import common, graph as graph_plans, ingest, live


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_adjacency_flattens_to_closed_graph(spark, odd_dir):
    closed = graph_plans.closed_graph(spark, odd_dir)
    flat = graph_plans.adjacency(spark, odd_dir).select("prev_title", F.explode("links").alias("l")).select(
        "prev_title", "l.curr_title", "l.n"
    )
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, closed.collect()))
    lists = graph_plans.adjacency(spark, odd_dir).collect()
    assert all([l.curr_title for l in r.links] == sorted(l.curr_title for l in r.links) for r in lists)


def test_settled_ranks_solve_the_recurrence(spark, odd_dir):
    weights = common.dump_weights(spark, odd_dir).collect()
    names = sorted({r.prev_title for r in weights})
    index = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for r in weights:
        w[index[r.prev_title], index[r.curr_title]] += r.weight
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * w.T, np.full(len(names), 0.15))
    got = {r.topic: r.rank for r in graph_plans.pagerank_until_stable(spark, odd_dir).collect()}
    assert len(got) == len(names)
    worst = max(abs(got[n] - want[i]) / want[i] for n, i in index.items())
    assert worst < 1e-6


def test_approx_pairs_bound(spark, odd_dir):
    clicks = common.clicks(spark, odd_dir)
    n = clicks.count()
    exact = {(r.source, r.topic): r["count"] for r in traffic.pair_counts(clicks).collect()}
    for r in traffic.approx_top_pairs(clicks, 10, 1e-4).collect():
        assert abs(r.est_count - exact[(r.source, r.topic)]) <= 1e-4 * n


def test_encoded_payloads_parse_back(spark, odd_dir):
    for r in ingest.encode_clicks(spark, odd_dir).collect():
        obj = json.loads(r.value)
        assert (obj["prev_title"], obj["curr_title"], obj["type"]) == (r.prev_title, r.curr_title, r.type)
        assert obj["timestamp"] == "2017-02-07 16:34:48"


def test_csv_round_trip_on_odd_rows(spark, odd_dir):
    written = sorted(map(tuple, ingest.heaviest(spark, odd_dir).select("prev_title", "curr_title", "n", "type").collect()), key=str)
    back = sorted(map(tuple, ingest.heaviest_pairs_csv_roundtrip(spark, odd_dir).collect()), key=str)
    assert back == written


def test_live_documents(spark, odd_dir):
    series = live.live_series(spark, odd_dir).persist()
    dashboard = {r.source for r in spark.read.parquet(os.path.join(odd_dir, "referrers.parquet")).where("on_dashboard").collect()}
    from clickgraph.operators import serving

    sources = spark.createDataFrame([(s,) for s in sorted(dashboard)], "source string")
    docs = {r.source: json.loads(r.json)["records"] for r in serving.series_json(series, sources).collect()}
    points = serving.series_points(series, sources).collect()
    for source, records in docs.items():
        assert source in dashboard
        mine = sorted((p for p in points if p.source == source), key=lambda p: p.position)
        assert [p["count"] for p in mine] == [rec["count"] for rec in reversed(records)]
    assert series.agg(F.sum("count")).first()[0] == common.clicks(spark, odd_dir).count()
    series.unpersist()


def test_processing_batches_and_rolled_archive(spark, odd_dir):
    rows = live.live_counts_processing_batches(spark, odd_dir).collect()
    assert sum(r["count"] for r in rows) == common.clicks(spark, odd_dir).count()
    files = live.archive_size_roll(spark, odd_dir).collect()
    total = spark.read.parquet(os.path.join(odd_dir, "click_messages.parquet")).where(
        "topic = 'clickstream' AND value IS NOT NULL"
    ).count()
    assert sum(f.lines for f in files) == total
