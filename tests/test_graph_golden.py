"""Hand-computed ranks and weights on a five-vertex graph."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickgraph.functions import keys
from clickgraph.operators import graph, pagerank as pr
from clickgraph.operators.traffic import click_edges
from tests.helpers import SMALL_GRAPH, edges, single_clicks

EXPECTED_RANKS = {
    0: {"A": 1, "B": 1, "C": 1, "other-bing": 1, "other-google": 1},
    1: {"A": 1.85, "B": 0.7875, "C": 2.0625, "other-bing": 0.15, "other-google": 0.15},
    2: {"A": 0.54046875, "B": 0.968125, "C": 3.19140625, "other-bing": 0.15, "other-google": 0.15},
    10: {"A": 0.452659569, "B": 0.374292342, "C": 3.873048089, "other-bing": 0.15, "other-google": 0.15},
}


def ranks_of(df):
    return {r["topic"]: r["rank"] for r in df.collect()}


def test_closed_graph_adds_loops(spark):
    closed = graph.closed_graph(graph.edge_weights(edges(spark, SMALL_GRAPH).withColumn("type", F.lit("link"))))
    rows = {(r.prev_title, r.curr_title): r.n for r in closed.collect()}
    assert len(rows) == 10
    assert rows[("C", "C")] == 1
    assert rows[("other-google", "other-google")] == 0
    assert rows[("other-bing", "other-bing")] == 0


def test_weights(spark):
    weights = graph.transition_weights(graph.closed_graph(edges(spark, SMALL_GRAPH)))
    got = {(r.prev_title, r.curr_title): r.weight for r in weights.collect()}
    assert got[("other-google", "A")] == pytest.approx(0.75)
    assert got[("other-google", "B")] == pytest.approx(0.25)
    assert got[("other-bing", "A")] == pytest.approx(1.0)
    assert got[("B", "C")] == pytest.approx(0.75)
    assert got[("C", "C")] == pytest.approx(1.0)
    assert got[("other-bing", "other-bing")] == 0.0


@pytest.mark.parametrize("iterations", [0, 1, 2, 10])
@pytest.mark.parametrize("edges_per_piece", [1, 1_000_000])
def test_ranks(spark, iterations, edges_per_piece):
    weights = graph.transition_weights(graph.closed_graph(edges(spark, SMALL_GRAPH)))
    got = ranks_of(pr.pagerank(weights, iterations, edges_per_piece=edges_per_piece))
    want = EXPECTED_RANKS[iterations]
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    assert sum(got.values()) == pytest.approx(5.0)


def test_single_clicks_give_same_ranks(spark):
    clicks = spark.createDataFrame(single_clicks(SMALL_GRAPH), "prev_title string, curr_title string")
    weights = graph.transition_weights(graph.closed_graph(click_edges(clicks)))
    got = ranks_of(pr.pagerank(weights, 10))
    for k, v in EXPECTED_RANKS[10].items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_unusable_rows_change_nothing(spark):
    rows = SMALL_GRAPH + [("A", "D", 0), ("A", "B", None), (None, "A", 5)]
    usable = graph.edge_weights(edges(spark, rows))
    weights = graph.transition_weights(graph.closed_graph(usable))
    got = ranks_of(pr.pagerank(weights, 10))
    assert set(got) == set(EXPECTED_RANKS[10])
    for k, v in EXPECTED_RANKS[10].items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_split_edge_changes_nothing(spark):
    rows = [r for r in SMALL_GRAPH if r != ("B", "C", 3)] + [("B", "C", 1), ("B", "C", 2)]
    weights = graph.transition_weights(graph.closed_graph(graph.edge_weights(edges(spark, rows))))
    got = ranks_of(pr.pagerank(weights, 10))
    for k, v in EXPECTED_RANKS[10].items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_self_loop_only_is_not_a_dead_end(spark):
    e = edges(spark, [("X", "X", 2), ("other-google", "X", 1), ("X", "Y", 1)])
    assert {r.title for r in graph.dead_ends(e).collect()} == {"Y"}
    assert {r.title for r in graph.entry_points(e).collect()} == {"other-google"}


def test_vertex_degrees(spark):
    e = graph.edge_weights(edges(spark, SMALL_GRAPH))
    rows = {r.title: (r.out_degree, r.in_degree, r.out_n, r.in_n) for r in graph.graph_vertices(e).collect()}
    assert rows["A"] == (2, 3, 2, 6)
    assert rows["C"] == (0, 2, 0, 4)
    assert rows["other-google"] == (2, 0, 4, 0)


def test_adjacency_lists(spark):
    closed = graph.closed_graph(edges(spark, SMALL_GRAPH))
    rows = {r.prev_title: [(l.curr_title, l.n) for l in r.links] for r in graph.adjacency(closed).collect()}
    assert rows["B"] == [("A", 1), ("C", 3)]
    assert rows["C"] == [("C", 1)]
    flat = sum(len(v) for v in rows.values())
    assert flat == closed.count()


def test_fixed_point(spark):
    weights = graph.transition_weights(graph.closed_graph(edges(spark, SMALL_GRAPH)))
    got = ranks_of(pr.pagerank_until_stable(weights))
    # Brute force: solve r = 0.15 + 0.85 * W^T r directly.
    rows = [(r.prev_title, r.curr_title, r.weight) for r in weights.collect()]
    names = sorted({a for a, _, _ in rows})
    index = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b, x in rows:
        w[index[a], index[b]] += x
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * w.T, np.full(len(names), 0.15))
    for name, i in index.items():
        assert got[name] == pytest.approx(want[i], rel=1e-6)
    assert got["other-google"] == pytest.approx(0.15)


def test_batched_runs_with_split_hubs(spark):
    weights = graph.transition_weights(graph.closed_graph(edges(spark, SMALL_GRAPH)))
    per_run = [
        weights.withColumn("run_id", F.lit(run_id)).withColumn("iterations", F.lit(steps))
        for run_id, steps in [(1, 2), (2, 10), (3, 0)]
    ]
    all_runs = per_run[0].unionByName(per_run[1]).unionByName(per_run[2])
    batched = pr.pagerank_by(all_runs, ["run_id"], "iterations", 10, edges_per_piece=1)
    got = {(r.run_id, r.topic): r.rank for r in batched.collect()}
    for run_id, steps in [(1, 2), (2, 10), (3, 0)]:
        for k, v in EXPECTED_RANKS[steps].items():
            assert got[(run_id, k)] == pytest.approx(v, abs=1e-9)


@pytest.mark.parametrize("edges_per_piece", [1, 1_000_000])
def test_graphs_ranked_together_equal_each_alone(spark, monkeypatch, edges_per_piece):
    # With the first seed, titles of equal length share a key.
    monkeypatch.setattr(keys, "hashed", lambda text, seed: F.xxhash64(F.lit(seed), F.col(text)) if seed else F.length(text).cast("long"))
    # The second graph lacks two links; "empty" has no click at all.
    rows = [(p, c, n, n if (p, c) not in (("B", "A"), ("B", "C")) else 0, 0) for p, c, n in SMALL_GRAPH]
    links = spark.createDataFrame([*rows, ("A", "B", 1, 1, 0)], "prev_title string, curr_title string, all int, some int, empty int")
    together = pr.rank_graphs(links, {"all": 10, "some": 3, "empty": 5}, edges_per_piece=edges_per_piece).collect()
    assert len(together) == 5 and all(r["empty"] is None for r in together)
    for name, steps in (("all", 10), ("some", 3)):
        clicked = links.where(F.col(name) > 0).groupBy("prev_title", "curr_title").agg(F.sum(name).alias("n"))
        alone = ranks_of(pr.pagerank(graph.transition_weights(graph.closed_graph(clicked)), steps))
        assert {r["topic"]: r[name] for r in together if r[name] is not None} == pytest.approx(alone, rel=1e-12)
