"""The click graph: weighted edges, its dead ends and entry points, and the
closed graph the ranking runs on.

Edges stay flat (one row per edge) throughout. Per-source totals are computed
with a two-phase aggregate, stored, and joined back instead of a window, so the
join can be split for a hub referrer with a large share of all edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.sources.tables import stored


def edge_weights(pairs: DataFrame) -> DataFrame:
    """One edge per (prev_title, curr_title) of usable dump rows, n summed.

    A row is usable when both titles are present and n is a positive number.
    Titles compare exactly: case, trailing spaces and empty text all count.
    """
    usable = pairs.where(
        F.col("prev_title").isNotNull()
        & F.col("curr_title").isNotNull()
        & F.col("n").isNotNull()
        & (F.col("n") > 0)
    )
    return usable.groupBy("prev_title", "curr_title").agg(F.sum("n").cast("long").alias("n"))


def _sources(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return edges.select(*by, F.col("prev_title").alias("title")).distinct()


def _targets(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return edges.select(*by, F.col("curr_title").alias("title")).distinct()


def dead_ends(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Titles clicked to but never clicked from (within each ``by`` group)."""
    return _targets(edges, by).join(_sources(edges, by), [*by, "title"], "left_anti")


def entry_points(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Titles clicked from but never clicked to (within each ``by`` group)."""
    return _sources(edges, by).join(_targets(edges, by), [*by, "title"], "left_anti")


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every vertex with its distinct out- and in-neighbours and weight each way."""
    out_side = edges.groupBy(F.col("prev_title").alias("title")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("n").alias("out_n")
    )
    in_side = edges.groupBy(F.col("curr_title").alias("title")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("n").alias("in_n")
    )
    both = out_side.join(in_side, "title", "full_outer")
    return both.select(
        "title",
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("out_n", F.lit(0)).cast("long").alias("out_n"),
        F.coalesce("in_n", F.lit(0)).cast("long").alias("in_n"),
    )


def closed_graph(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edges plus a weight-1 loop on each dead end and a weight-0 loop on each entry point.

    Afterwards every title is both a source and a target: a dead end feeds its
    rank back to itself and an entry point stays in the rank vector. With
    ``by``, each group of edges (for example one ranking run) is closed alone.
    """
    loops_in = dead_ends(edges, by).select(
        *by, F.col("title").alias("prev_title"), F.col("title").alias("curr_title"), F.lit(1).cast("long").alias("n")
    )
    loops_out = entry_points(edges, by).select(
        *by, F.col("title").alias("prev_title"), F.col("title").alias("curr_title"), F.lit(0).cast("long").alias("n")
    )
    return edges.select(*by, "prev_title", "curr_title", "n").unionByName(loops_in).unionByName(loops_out)


def adjacency(edges: DataFrame) -> DataFrame:
    """Each source's out-links as one list of (curr_title, n), sorted by curr_title.

    An inspection view; the ranking itself keeps edges flat.
    """
    return edges.groupBy("prev_title").agg(
        F.sort_array(F.collect_list(F.struct("curr_title", "n"))).alias("links")
    )


def transition_weights(closed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """weight = n / (sum of n over the source's edges); a source's weights sum to 1.

    The totals are stored first, so the join can split a source with very many edges.
    """
    closed = stored(closed, "closed-graph")
    totals = stored(closed.groupBy(*by, "prev_title").agg(F.sum("n").alias("_total")), "source-totals")
    return closed.join(totals, [*by, "prev_title"]).select(
        *by,
        "prev_title",
        "curr_title",
        F.try_divide(F.col("n").cast("double"), F.col("_total").cast("double")).alias("weight"),
    )
