"""Laws the queries keep on the shared test tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from clickgraph.operators import graph, traffic
from clickgraph.operators.sampling import sample_clicks
from clickgraph.plans import common, ingest


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_weights_sum_to_one_per_source(spark, small_dir):
    weights = common.dump_weights(spark, small_dir)
    sums = weights.groupBy("prev_title").agg(F.sum("weight").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_every_title_is_source_and_target(spark, small_dir):
    closed = graph.closed_graph(common.dump_edges(spark, small_dir))
    sources = {r[0] for r in closed.select("prev_title").distinct().collect()}
    targets = {r[0] for r in closed.select("curr_title").distinct().collect()}
    assert sources == targets


def test_counts_sum_to_clicks(spark, small_dir):
    clicks = common.clicks(spark, small_dir)
    n = clicks.count()
    assert traffic.pair_counts(clicks).agg(F.sum("count")).first()[0] == n
    assert traffic.source_activity(clicks).agg(F.sum("count")).first()[0] == n


def test_approx_top_pairs_error_bound(spark, mid_dir):
    clicks = common.clicks(spark, mid_dir)
    n = clicks.count()
    eps = 1e-4
    exact = {(r.source, r.topic): r["count"] for r in traffic.pair_counts(clicks).collect()}
    approx = traffic.approx_top_pairs(clicks, k=10, eps=eps).collect()
    assert len(approx) == min(10, len(exact))
    for r in approx:
        assert abs(r.est_count - exact[(r.source, r.topic)]) <= eps * n
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {k for k, v in exact.items() if v > tenth + 2 * eps * n}
    assert must <= {(r.source, r.topic) for r in approx}


def test_sample_is_exact_size_uniform_and_repeatable(spark, small_dir):
    pool = ingest.heaviest(spark, small_dir).persist()
    m = pool.count()
    draws = 200_000
    first = sample_clicks(spark, pool, draws, 7, m)
    counts = first.groupBy("position").count().collect()
    assert sum(r["count"] for r in counts) == draws
    expected = draws / m
    band = 5 * math.sqrt(draws * (1 / m) * (1 - 1 / m))
    assert len(counts) == m
    assert all(abs(r["count"] - expected) <= band for r in counts)
    again = sample_clicks(spark, pool, draws, 7, m).groupBy("position").count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts))
    other = sample_clicks(spark, pool, draws, 8, m).groupBy("position").count()
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, counts))


def test_publish_round_trip(spark, small_dir):
    sent = sorted(r.value for r in ingest.encode_clicks(spark, small_dir).collect())
    got = ingest.publish_clicks(spark, small_dir).collect()
    assert sorted(r.value for r in got) == sent
    assert {r.topic for r in got} == {"clickstream"}


def test_series_json_parses_back(spark, small_dir):
    import json

    from clickgraph.plans import live

    docs = {r.source: json.loads(r.json) for r in live.series_json(spark, small_dir).collect()}
    latest = {r.source: json.loads(r.json) for r in live.latest_json(spark, small_dir).collect()}
    assert docs and set(docs) == set(latest)
    for source, doc in docs.items():
        records = doc["records"]
        assert 0 < len(records) <= 100
        assert all(rec["source"] == source for rec in records)
        assert records[0] == latest[source]["record"][0]
        assert records[0]["time"].endswith(" GMT")
