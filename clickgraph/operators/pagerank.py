"""Click-weighted PageRank over the closed graph.

    r_0(v)     = 1
    r_{i+1}(v) = (1 - d) + d * sum over edges (u, v) of r_i(u) * w(u, v)

Ranks sum to the vertex count. Dead ends keep their rank through their
weight-1 loop and entry points settle at 1 - d. Each step is a join of the
flat weighted edges to the ranks and an aggregate by target. The weighted
edges are partitioned once and cached, so steps move only the rank vector,
and the rank vector is checkpointed to the shared checkpoint folder so plans
stay short and a lost executor recomputes one step, not the whole history.

A hub referrer can own a large share of all edges. A source with more than
``edges_per_piece`` out-edges is split into pieces:
its edges are partitioned by (source, piece), the piece being a hash of the
target, and its rank is copied once per piece to meet them. Every other
source is one piece, so its rank is not copied. Each rank row carries its
vertex's piece count, which the step passes on from edge targets to the new
ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.functions.keys import distinct_keys
from clickgraph.operators.graph import closed_graph, transition_weights
from clickgraph.operators.topk import top_k
from clickgraph.sources.tables import loop_store, stored

DAMPING = 0.85
ITERATIONS = 10
EDGES_PER_PIECE = 1_000_000
EDGES_PER_PARTITION = 2_000_000

PIECES = "_pieces"
_TARGET_PIECES = "_target_pieces"
PIECE = "_piece"


def initial_ranks(closed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every vertex of the closed graph at 1.0 (every vertex is a source there)."""
    return closed.select(*by, F.col("prev_title").alias("topic")).distinct().withColumn("rank", F.lit(1.0))


def rank_inflow(weights: DataFrame, ranks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank flowing into each vertex: sum of rank(u) * weight(u, v) over its in-edges."""
    sources = ranks.select(*by, F.col("topic").alias("prev_title"), "rank")
    contrib = weights.join(sources, [*by, "prev_title"]).select(
        *by, F.col("curr_title").alias("_target"), (F.col("rank") * F.col("weight")).alias("_c")
    )
    return contrib.groupBy(*by, F.col("_target").alias("topic")).agg(F.sum("_c").alias("inflow"))


def rank_step(weights: DataFrame, ranks: DataFrame, damping: float = DAMPING, by: Sequence[str] = ()) -> DataFrame:
    """One damped step: (1 - d) + d * inflow."""
    return rank_inflow(weights, ranks, by).select(
        *by, "topic", (F.lit(1.0 - damping) + F.lit(damping) * F.col("inflow")).alias("rank")
    )


def split_hubs(
    weights: DataFrame,
    by: Sequence[str] = (),
    edges_per_piece: int = EDGES_PER_PIECE,
) -> DataFrame:
    """Weighted edges tagged for the loop: the source's piece count, the
    target's piece count and the edge's piece, partitioned by (source, piece)
    and cached."""
    # The edges feed three branches below; persist them so their lineage
    # (decoding, counting, closing the graph) runs once.
    edges = weights.select(*by, "prev_title", "curr_title", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    degree = edges.groupBy(*by, "prev_title").agg(F.count(F.lit(1)).alias("_degree"))
    pieces = degree.select(
        *by,
        "prev_title",
        F.ceil(F.col("_degree") / F.lit(int(edges_per_piece))).cast("int").alias(PIECES),
    )
    pieces = stored(pieces, "hub-pieces")
    targets = pieces.select(*by, F.col("prev_title").alias("curr_title"), F.col(PIECES).alias(_TARGET_PIECES))
    tagged = (
        edges.join(pieces, [*by, "prev_title"])
        .join(targets, [*by, "curr_title"])
        .withColumn(PIECE, F.pmod(F.xxhash64("curr_title"), F.col(PIECES)).cast("int"))
    )
    # The cached edges keep their partitioning for the whole loop, so size it
    # from the edge count: enough partitions for the data, at least one per core.
    try:
        cores = weights.sparkSession.sparkContext.defaultParallelism
    except Exception:
        cores = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(cores, -(-edges.count() // EDGES_PER_PARTITION))
    tagged = tagged.repartition(parts, *by, "prev_title", PIECE).persist(StorageLevel.MEMORY_AND_DISK)
    tagged.count()
    edges.unpersist()
    return tagged


def _start(tagged: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        tagged.select(*by, F.col("prev_title").alias("topic"), PIECES)
        .distinct()
        .withColumn("rank", F.lit(1.0))
    )


def _step(tagged: DataFrame, ranks: DataFrame, damping: float, by: Sequence[str]) -> DataFrame:
    """One step on hub-split edges; ranks carry their vertex's piece count."""
    sources = ranks.select(
        *by,
        F.col("topic").alias("prev_title"),
        "rank",
        F.explode(F.sequence(F.lit(0), F.col(PIECES) - 1)).alias(PIECE),
    )
    contrib = tagged.join(sources, [*by, "prev_title", PIECE]).select(
        *by, "curr_title", _TARGET_PIECES, (F.col("rank") * F.col("weight")).alias("_c")
    )
    return contrib.groupBy(*by, F.col("curr_title").alias("topic"), F.col(_TARGET_PIECES).alias(PIECES)).agg(
        (F.lit(1.0 - damping) + F.lit(damping) * F.sum("_c")).alias("rank")
    )


def _finish(ranks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return ranks.select(*by, "topic", "rank")


def pagerank(
    weights: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    checkpoint_every: int = 1,
    edges_per_piece: int = EDGES_PER_PIECE,
) -> DataFrame:
    """Ranks after a fixed number of damped steps; no convergence test.

    ``weights`` is the output of :func:`clickgraph.operators.graph.transition_weights`.
    Zero iterations leave every rank at 1.0.
    """
    tagged = split_hubs(weights, edges_per_piece=edges_per_piece)
    ranks = _start(tagged, [])
    for i in range(iterations):
        ranks = _step(tagged, ranks, damping, [])
        if checkpoint_every and (i + 1) % checkpoint_every == 0:
            ranks = ranks.checkpoint(eager=True)
    ranks = ranks.checkpoint(eager=True)
    tagged.unpersist()
    return _finish(ranks)


def steps_to_settle(vertices: int, damping: float = DAMPING, rel_tol: float = 1e-7) -> int:
    """Steps after which every rank is within ``rel_tol`` of the fixed point.

    The starting ranks and the settled ones each sum to the vertex count, so they
    are at most twice that apart. A step shrinks the distance by ``damping``, and
    no settled rank is under 1 - damping.
    """
    return max(1, math.ceil(math.log(rel_tol * (1.0 - damping) / (2 * max(1, vertices))) / math.log(damping)))


def pagerank_until_stable(
    weights: DataFrame,
    damping: float = DAMPING,
    rel_tol: float = 1e-7,
    check_every: int = 5,
    edges_per_piece: int = EDGES_PER_PIECE,
) -> DataFrame:
    """Ranks at the fixed point of the same recurrence, to ``rel_tol`` relative error.

    The step is a contraction by ``damping`` in the L1 norm, so after a step
    that moves the ranks by delta (L1) the distance to the fixed point is at
    most delta * d / (1 - d). Every rank is at least 1 - d, which turns that
    into a bound on each rank's relative error. The loop stops once the bound
    is under ``rel_tol``. On large graphs rounding can keep the change above
    that, so it also stops after the steps that suffice for any graph of the size.
    """
    tagged = split_hubs(weights, edges_per_piece=edges_per_piece)
    ranks = _start(tagged, []).checkpoint(eager=True)
    floor = 1.0 - damping
    done, enough = 0, steps_to_settle(ranks.count(), damping, rel_tol)
    while done < enough:
        for _ in range(check_every):
            ranks = _step(tagged, ranks, damping, [])
            done += 1
        ranks = ranks.checkpoint(eager=True)
        last = _step(tagged, ranks, damping, []).checkpoint(eager=True)
        done += 1
        delta = (
            last.alias("b")
            .join(ranks.alias("a"), "topic")
            .agg(F.sum(F.abs(F.col("b.rank") - F.col("a.rank"))).alias("d"))
            .first()["d"]
        )
        ranks = last
        if delta is None or delta * damping / (1.0 - damping) / floor < rel_tol:
            break
    tagged.unpersist()
    return _finish(ranks)


def settle_ranks(weights: DataFrame, known: DataFrame | None = None, damping: float = DAMPING, rel_tol: float = 1e-4) -> DataFrame:
    """Settled ranks, starting from ``known`` ones (topic, rank) of an earlier graph.

    A page's gap is what one more step would change its rank by. Only pages with a gap
    above a limit add it to their rank and pass it on, so after few new clicks
    most of the graph stays untouched. What a page passes to itself is
    added up at once. With every gap at most ``rel_tol`` times 1 - damping, no rank is
    further than ``rel_tol`` of itself from the settled one, as settled ranks are the
    same sum with gaps of 1 - damping everywhere.
    """
    loop = F.when(F.col("prev_title") == F.col("curr_title"), F.col("weight"))
    gain = (1 / (1 - damping * F.coalesce(F.max(loop), F.lit(0.0)))).alias("gain")
    loops = stored(weights.groupBy("prev_title").agg(gain, F.ceil(F.count("*") / EDGES_PER_PIECE).cast("int").alias(PIECES)), "rank-loops")
    edges = stored(weights.where("prev_title != curr_title AND weight > 0").select("prev_title", "curr_title", "weight"), "rank-edges")
    edges = dealt_edges(edges, loops.select("prev_title", PIECES), "prev_title", "curr_title")
    # With its loop, a page's rank is gain * (1 - damping + damping * what others pass on).
    state = loops.select(F.col("prev_title").alias("topic"), "gain", PIECES)
    if known is None:
        state = state.select("*", F.lit(0.0).alias("rank"), F.lit(1.0 - damping).alias("gap"))
    else:
        start = state.join(known, "topic", "left").select("topic", "gain", PIECES, F.coalesce("rank", F.lit(0.0)).alias("rank"))
        start = stored(start, "known-ranks")
        ranks = start.select(F.col("topic").alias("prev_title"), each_piece(), "rank")
        inflow = edges.join(ranks.hint("shuffle_hash"), ["prev_title", PIECE]).groupBy("curr_title").agg(F.sum(F.col("rank") * F.col("weight")).alias("inflow"))
        passed = damping * F.coalesce("inflow", F.lit(0.0))
        gap = F.lit(1.0 - damping) + passed - F.col("rank") / F.col("gain")
        state = start.join(inflow, start["topic"] == inflow["curr_title"], "left").select("topic", "gain", PIECES, "rank", gap.alias("gap"))
    store = loop_store(weights.sparkSession, "rank-state")
    state = store(state)
    moving = F.abs("gap") > rel_tol * (1.0 - damping)
    while state.where(moving).head(1):
        sent = state.where(moving).select(F.col("topic").alias("prev_title"), each_piece(), (damping * F.col("gap") * F.col("gain")).alias("sent"))
        got = edges.join(sent.hint("shuffle_hash"), ["prev_title", PIECE]).groupBy(F.col("curr_title").alias("topic")).agg(F.sum(F.col("sent") * F.col("weight")).alias("got"))
        rank = F.col("rank") + F.when(moving, F.col("gap") * F.col("gain")).otherwise(0.0)
        gap = F.when(moving, 0.0).otherwise(F.col("gap")) + F.coalesce("got", F.lit(0.0))
        state = store(state.join(got, "topic", "left").select("topic", "gain", PIECES, rank.alias("rank"), gap.alias("gap")))
    edges.unpersist()
    return state.select("topic", "rank")


def settle_click_ranks(edges: DataFrame, known: DataFrame | None = None, rel_tol: float = 1e-4) -> DataFrame:
    """Settled ranks (topic, rank) of the pages of click edges (prev_title, curr_title, n).

    As :func:`settle_ranks` on the closed graph, but the steps pass on short keys instead of titles.
    """
    titles = stored(edges.select(F.col("prev_title").alias("topic")).union(edges.select("curr_title")).distinct(), "titles")
    key = distinct_keys(titles, "topic")
    links = edges.select(key("prev_title").alias("prev_title"), key("curr_title").alias("curr_title"), "n")
    if known is not None:
        known = titles.join(known, "topic").select(key("topic").alias("topic"), "rank")
    ranks = settle_ranks(transition_weights(closed_graph(links)), known, rel_tol=rel_tol)
    return titles.withColumn("key", key("topic")).join(ranks.toDF("key", "rank"), "key").drop("key")


def pagerank_by(
    weights: DataFrame,
    by: Sequence[str],
    iterations_col: str,
    max_iterations: int,
    damping: float = DAMPING,
    edges_per_piece: int = EDGES_PER_PIECE,
) -> DataFrame:
    """Many independent rankings at once, one per ``by`` group.

    ``weights`` carries each group's step count in ``iterations_col``. All
    groups step together; a group whose count is reached leaves the loop with
    its ranks. One loop of ``max_iterations`` steps replaces one loop per
    group, and each step touches only the groups still running.
    """
    keys = [*by, iterations_col]
    tagged = split_hubs(weights.select(*keys, "prev_title", "curr_title", "weight"), keys, edges_per_piece)
    ranks = _start(tagged, keys).checkpoint(eager=True)
    finished = []
    for i in range(max_iterations):
        # Groups that have taken their steps leave the loop once, as they are.
        finished.append(ranks.where(F.col(iterations_col) <= F.lit(i)))
        running = F.col(iterations_col) > F.lit(i)
        ranks = _step(tagged.where(running), ranks.where(running), damping, keys).checkpoint(eager=True)
    tagged.unpersist()
    result = ranks
    for part in finished:
        result = result.unionByName(part)
    return _finish(result, by)


def each_piece():
    """Copies a page's row once for each of its pieces."""
    return F.explode(F.sequence(F.lit(0), F.col(PIECES) - 1)).alias(PIECE)


def dealt_edges(edges: DataFrame, pages: DataFrame, source: str, target: str, sums: Sequence[str] = ()) -> DataFrame:
    """Cached edges, partitioned by their source and piece; ``pages`` has each source's number of pieces.

    With ``sums``, an edge may come in several rows; they become one with the sums of these columns.
    """
    # Only a source with very many edges has several pieces, so there are few.
    hubs = F.broadcast(pages.where(F.col(PIECES) > 1))
    piece = F.pmod(F.xxhash64(target), F.coalesce(PIECES, F.lit(1))).cast("int")
    parts = max(edges.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // EDGES_PER_PARTITION))
    dealt = edges.join(hubs, source, "left").withColumn(PIECE, piece).drop(PIECES).repartition(parts, source, PIECE)
    if sums:
        # All rows of an edge are in one partition already.
        dealt = dealt.groupBy(source, target, PIECE).agg(*[F.sum(c).cast("long").alias(c) for c in sums])
    dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)
    # Spark knows how they are dealt only once they are cached; until then a join would shuffle them again.
    dealt.count()
    return dealt


def rank_graphs(
    links: DataFrame,
    steps: dict[str, int],
    damping: float = DAMPING,
    edges_per_piece: int = EDGES_PER_PIECE,
) -> DataFrame:
    """Ranks of several graphs with many links in common, each after its own number of steps.

    ``links`` has prev_title, curr_title and a column of click counts for each graph; a
    link may come in several rows. ``steps`` names these columns. The result has each
    title as ``topic`` and a column of ranks for each graph, null where the graph lacks
    the title.

    Titles are long and every step sends something over each link. So links hold short
    keys instead, and one row carries the counts of all graphs. A page without links keeps
    its rank, as in :func:`clickgraph.operators.graph.closed_graph`.
    """
    graphs = list(steps)
    links = stored(links.select("prev_title", "curr_title", *graphs), "links")
    titles = stored(links.select(F.col("prev_title").alias("topic")).union(links.select("curr_title")).distinct(), "titles")
    key = distinct_keys(titles, "topic")
    edges = links.select(key("prev_title").alias("prev"), key("curr_title").alias("curr"), *graphs)

    # Clicks that leave a page: 0 if it is only a target, null if the graph lacks it.
    sources = edges.select(F.col("prev").alias("key"), F.lit(1).alias("degree"), *[F.when(F.col(g) > 0, F.col(g)).alias(g) for g in graphs])
    targets = edges.select("curr", F.lit(0), *[F.when(F.col(g) > 0, F.lit(0)) for g in graphs])
    pieces = F.greatest(F.lit(1), F.ceil(F.sum("degree") / edges_per_piece)).cast("int").alias(PIECES)
    pages = sources.union(targets).groupBy("key").agg(pieces, *[F.sum(g).alias(g) for g in graphs])
    state = stored(pages.select("*", *[F.when(F.col(g).isNotNull(), F.lit(1.0)).alias(f"{g}_rank") for g in graphs]), "page-ranks")

    edges = dealt_edges(edges, state.select(F.col("key").alias("prev"), PIECES), "prev", "curr", sums=graphs)
    store = loop_store(links.sparkSession, "page-ranks")
    for step in range(max(steps.values(), default=0)):
        running = [g for g in graphs if steps[g] > step]
        shares = [F.when(F.col(g) > 0, F.col(f"{g}_rank") / F.col(g)).alias(f"{g}_share") for g in running]
        sent = state.select(F.col("key").alias("prev"), each_piece(), *shares)
        # A part's pages are far fewer than its links, which needn't be sorted this way.
        passed = edges.join(sent.hint("shuffle_hash"), ["prev", PIECE]).groupBy(F.col("curr").alias("key"))
        got = passed.agg(*[F.sum(F.col(g) * F.col(f"{g}_share")).alias(f"{g}_got") for g in running])
        ranks = []
        for g in graphs:
            rank = F.col(f"{g}_rank")
            if g in running:
                kept = F.when(F.col(g) == 0, rank).otherwise(0.0)
                rank = F.when(F.col(g).isNotNull(), 1.0 - damping + damping * (F.coalesce(f"{g}_got", F.lit(0.0)) + kept))
            ranks.append(rank.alias(f"{g}_rank"))
        state = store(state.join(got, "key", "left").select("key", PIECES, *graphs, *ranks))
    edges.unpersist()
    ranks = state.select("key", *[F.col(f"{g}_rank").alias(g) for g in graphs])
    return titles.withColumn("key", key("topic")).join(ranks, "key").drop("key")


def rank_snapshot(ranks: DataFrame, date, k: int = 100) -> DataFrame:
    """The k highest ranks stamped with a date; ties on the 6-decimal rank go by topic."""
    order = [F.round("rank", 6).desc(), F.col("topic").asc_nulls_last()]
    snap = top_k(ranks, order, k)
    return snap.select("topic", "rank", F.lit(date).cast("date").alias("date"))
