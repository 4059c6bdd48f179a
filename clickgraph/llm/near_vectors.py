"""Groups of vectors that are nearly the same, found through the reference points nearest to each."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.components import connected_components
from clickgraph.llm.frames import share_package
from clickgraph.llm.vectors import matrix, padded, usable
from clickgraph.sources.tables import stored

#: Reference points that describe a vector. Those that share two are compared.
NEAREST = 8
#: The most reference points, whatever the size of the table. From some eight million vectors on, lists then grow longer.
MOST_PIVOTS = 4096
#: Vectors that a task compares with each other, or with as many others.
BLOCK = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors, none of them zero, at length 1 and in double precision."""
    rows = vectors.astype(np.float64)
    # With a largest component of 1, squares stay in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(sample: np.ndarray, cosine: float) -> np.ndarray:
    """The vectors of a sample that aren't this near to an earlier one that is kept.

    A large group of copies would otherwise hold many reference points at equal
    distances, and each of its members would pick others.
    """
    kept = np.zeros_like(sample)
    count = 0
    for row in sample:
        if not count or (kept[:count] @ row).max() < cosine:
            kept[count] = row
            count += 1
    return kept[:count] if count > 1 else np.repeat(kept[:1], 2, axis=0)


def joined(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the smallest one that the links between ``left`` and ``right`` lead to."""
    labels = np.arange(size)
    while True:
        least = np.minimum(labels[left], labels[right])
        new = labels.copy()
        for end in (left, right, labels[left], labels[right]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _links(vectors: np.ndarray, pivots: np.ndarray, side: np.ndarray, pivot: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, other rows and which of them link, among the vectors on one pivot's list.

    The list is taken apart by a second, higher pivot, so that only vectors that share
    two are compared. A pair that shares more meets again, here or on other lists; it
    counts where the two are the lowest it shares. In a split list ``side`` tells
    two blocks apart, and only pairs across them count.
    """
    rows, places = np.nonzero(pivots > pivot)
    order = np.argsort(pivots[rows, places], kind="stable")
    rows, seconds = rows[order], pivots[rows, places][order]
    cuts = np.flatnonzero(np.diff(seconds)) + 1
    across = side.any()
    for members, second in zip(np.split(rows, cuts), seconds[np.r_[0, cuts]] if len(seconds) else []):
        left, right = (members[~side[members]], members[side[members]]) if across else (members, members)
        if not len(left) or len(members) < 2 or not len(right):
            continue
        close = vectors[left] @ vectors[right].T >= cosine
        if not across:
            close = np.triu(close, 1)
        if not close.any():
            continue
        lower = np.where((pivots[members] < second) & (pivots[members] != pivot), pivots[members], -1)
        known, codes = np.unique(lower, return_inverse=True)
        has = np.zeros((len(vectors), len(known)), np.float32)
        has[members[:, None], codes.reshape(lower.shape)] = 1
        has[:, known == -1] = 0
        close &= has[left] @ has[right].T == 0
        yield left, right, close


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Every vec_id with its number of near vectors, its group and whether to keep it.

    ``vectors`` has vec_id and embedding. Two vectors link when their cosine is at least
    ``cosine``. A group is all that links lead to; component_id is its smallest vec_id,
    which is the one kept. Equal vectors are compared as one.

    Each vector is described by the ``NEAREST`` reference points closest to it, and all that share two
    of them are compared exactly. So no link is wrong, and few are missed: at a
    cosine of 0.9 about 1 in 1,000 with 256 reference points and 1 in 25 with 4,096, nearer
    pairs less. The reference points are a sample of the vectors, their number the
    square root of twice the rows, at most ``MOST_PIVOTS``. Every vector is indexed.

    Vectors that are missing, empty or zero, or have a missing or infinite component, link with
    nothing, nor do rows without an id. A shorter vector counts as if it went on with
    zeros. Rows that repeat an id are one point with the links of all. Other columns are ignored.
    """
    spark = vectors.sparkSession
    share_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    some = F.col("vec_id").isNotNull() & usable("embedding") & F.exists("embedding", lambda x: x != 0)
    distinct = rows.where(some).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "vectors")
    count, size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    zero = F.lit(0).cast(distinct.schema["embedding"].dataType.elementType)
    filled = distinct.select("id", "copies", padded("embedding", size, zero).alias("vector"))
    wanted = min(MOST_PIVOTS, math.ceil(math.sqrt(2 * count)))
    sample = filled.orderBy(F.xxhash64("vector"), "id").limit(wanted).select("vector").toArrow()
    # Pivots nearer than two links can reach would describe the same vectors.
    points = spread_out(unit(matrix(sample["vector"])), 2 * cosine * cosine - 1)
    nearest = min(NEAREST, len(points))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            likeness = unit(matrix(batch["vector"])) @ points.T
            pivots = np.sort(np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest], axis=1).astype(np.int32)
            offsets = pa.array(np.arange(len(pivots) + 1, dtype=np.int32) * nearest)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pivots.ravel())], [*batch.schema.names, "pivots"])

    kind = filled.schema["vector"].dataType.simpleString()
    described = stored(filled.mapInArrow(describe, f"id long, copies long, vector {kind}, pivots array<int>"), "pivots")
    # The highest pivot of a vector has no higher one to share with it.
    listed = described.withColumn("pivot", F.explode(F.slice("pivots", 1, nearest - 1)))
    # One row per pivot.
    lengths = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    listed = listed.join(F.broadcast(lengths), "pivot").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    listed = listed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    listed = listed.select(
        "pivot", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), (F.col("own") > F.col("other")).alias("side"), "id", "copies", "vector", "pivots"
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
        found, ends = np.zeros(len(ids)), []
        given = unit(matrix(table["vector"])), matrix(table["pivots"]), table["side"].to_numpy(), table["pivot"][0].as_py()
        for left, right, close in _links(*given, cosine):
            np.add.at(found, left, close @ copies[right])
            np.add.at(found, right, copies[left] @ close)
            i, j = np.nonzero(close)
            # A star for each part is enough to know what belongs together.
            root = joined(len(ids), left[i], right[j])
            linked = np.flatnonzero(root != np.arange(len(ids)))
            ends.append((linked, root[linked]))
        root = joined(len(ids), *(np.concatenate(x) for x in zip(*ends))) if ends else np.arange(len(ids))
        some = found > 0
        return pa.table({"id": ids[some], "links": found[some].astype(np.int64), "least": ids[root[some]]})

    found = stored(listed.groupBy("pivot", "a", "b").applyInArrow(compare, "id long, links long, least long"), "vector-links")
    groups = connected_components(found.select("id", "least"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id")
    several = distinct.where("copies > 1")
    # A copy takes what the smallest id with its vector has.
    same = rows.where(some).join(several.select("embedding", "id"), "embedding").groupBy("vec_id").agg(F.min("id").alias("id"))
    more = several.groupBy("id").agg((F.sum("copies") - 1).alias("more"))
    results = stored(linked.join(more, "id", "full_outer"), "near-vectors")
    placed = rows.select("vec_id").join(same, "vec_id", "left").withColumn("id", F.coalesce("id", "vec_id")).join(results, "id", "left")
    group = F.coalesce("component", "id")
    links = F.coalesce("links", F.lit(0)) + F.coalesce("more", F.lit(0))
    return placed.select("vec_id", links.cast("long").alias("n_links"), group.alias("component_id"), F.coalesce(group == F.col("vec_id"), F.lit(True)).alias("kept"))
