"""Queries over the dump graph and the click graph, including the rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickgraph.operators import graph, pagerank as pr
from clickgraph.operators.traffic import click_edges as edges_from_clicks
from clickgraph.plans.common import (
    CLICKS_SQL,
    DUMP_EDGES_SQL,
    clicks,
    closed_graph_sql,
    dump_edges,
    dump_weights,
    pagerank_sql,
)
from clickgraph.sources.tables import stored

SNAPSHOT_DATE = dt.date(2017, 2, 9)


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump edges: usable rows merged into one weighted edge per pair."""
    return dump_edges(spark, data_dir)


def dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages clicked to but never clicked from in the dump edges."""
    return graph.dead_ends(dump_edges(spark, data_dir))


def entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrers clicked from but never clicked to in the dump edges."""
    return graph.entry_points(dump_edges(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the dump graph with its degree and weight each way."""
    return graph.graph_vertices(dump_edges(spark, data_dir))


def closed_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump graph closed with loops so every vertex is a source and a target."""
    return graph.closed_graph(dump_edges(spark, data_dir))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's out-links in the closed dump graph as one sorted list."""
    return graph.adjacency(graph.closed_graph(dump_edges(spark, data_dir)))


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source's weight going over each edge of the closed dump graph."""
    return dump_weights(spark, data_dir)


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting rank vector: every vertex at 1.0."""
    return pr.initial_ranks(graph.closed_graph(dump_edges(spark, data_dir)))


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flowing into each vertex from the starting ranks, before damping."""
    weights = dump_weights(spark, data_dir)
    return pr.rank_inflow(weights, stored(pr.initial_ranks(weights), "initial-ranks"))


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One damped ranking step from the starting ranks."""
    weights = dump_weights(spark, data_dir)
    return pr.rank_step(weights, stored(pr.initial_ranks(weights), "initial-ranks"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the dump graph after ten damped steps."""
    return pr.pagerank(dump_weights(spark, data_dir), iterations=10)


def pagerank_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the dump graph at the fixed point of the recurrence."""
    return pr.settle_click_ranks(stored(dump_edges(spark, data_dir), "dump-edges"), rel_tol=1e-7)


def rank_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-ranked pages of the dump graph, stamped with the snapshot date."""
    ranks = pr.pagerank(dump_weights(spark, data_dir), iterations=10)
    return pr.rank_snapshot(ranks, SNAPSHOT_DATE, k=100)


def click_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition weights of the graph built from individual clicks."""
    edges = stored(edges_from_clicks(clicks(spark, data_dir)), "click-edges")
    return graph.transition_weights(graph.closed_graph(edges))


def click_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of every page from individual clicks after ten steps."""
    return pr.pagerank(click_weights(spark, data_dir), iterations=10)


EDGE_WEIGHTS_SQL = DUMP_EDGES_SQL + "SELECT prev_title, curr_title, n FROM edges"

DEAD_ENDS_SQL = DUMP_EDGES_SQL + """
SELECT DISTINCT curr_title AS title FROM edges WHERE curr_title NOT IN (SELECT prev_title FROM edges)
"""

ENTRY_POINTS_SQL = DUMP_EDGES_SQL + """
SELECT DISTINCT prev_title AS title FROM edges WHERE prev_title NOT IN (SELECT curr_title FROM edges)
"""

GRAPH_VERTICES_SQL = DUMP_EDGES_SQL + """
, o AS (SELECT prev_title AS title, count(*) AS d, sum(n) AS w FROM edges GROUP BY 1),
  i AS (SELECT curr_title AS title, count(*) AS d, sum(n) AS w FROM edges GROUP BY 1)
SELECT coalesce(o.title, i.title) AS title,
       CAST(coalesce(o.d, 0) AS BIGINT) AS out_degree, CAST(coalesce(i.d, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(o.w, 0) AS BIGINT) AS out_n, CAST(coalesce(i.w, 0) AS BIGINT) AS in_n
FROM o FULL OUTER JOIN i ON o.title = i.title
"""

_DUMP_GRAPH_SQL = closed_graph_sql(DUMP_EDGES_SQL)

CLOSED_GRAPH_SQL = _DUMP_GRAPH_SQL + "SELECT prev_title, curr_title, CAST(n AS BIGINT) AS n FROM closed"

TRANSITION_WEIGHTS_SQL = _DUMP_GRAPH_SQL + "SELECT prev_title, curr_title, weight FROM weights"

INITIAL_RANKS_SQL = _DUMP_GRAPH_SQL + "SELECT DISTINCT prev_title AS topic, 1.0::DOUBLE AS rank FROM closed"

RANK_INFLOW_SQL = _DUMP_GRAPH_SQL + "SELECT curr_title AS topic, sum(weight) AS inflow FROM weights GROUP BY 1"

RANK_STEP_SQL = _DUMP_GRAPH_SQL + """
SELECT curr_title AS topic, 0.15 + 0.85 * sum(weight) AS rank FROM weights GROUP BY 1
"""

PAGERANK_SQL = pagerank_sql(_DUMP_GRAPH_SQL, 10) + "SELECT topic, rank FROM ranks WHERE i = 10"

RANK_SNAPSHOT_SQL = pagerank_sql(_DUMP_GRAPH_SQL, 10) + """
SELECT topic, rank, DATE '2017-02-09' AS date FROM ranks WHERE i = 10
ORDER BY round(rank, 6) DESC, topic ASC LIMIT 100
"""

_CLICK_GRAPH_SQL = closed_graph_sql(CLICKS_SQL + """
, edges AS (SELECT prev_title, curr_title, count(*) AS n FROM clicks
            WHERE prev_title IS NOT NULL AND curr_title IS NOT NULL GROUP BY 1, 2)
""")

CLICK_PAGERANK_SQL = pagerank_sql(_CLICK_GRAPH_SQL, 10) + "SELECT topic, rank FROM ranks WHERE i = 10"
