"""Hard negatives for training embedding models: rows of another label that score almost as high as a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.frames import share_package
from clickgraph.llm.vectors import matrix, padded, usable
from clickgraph.operators.topk import top_k_per_key
from clickgraph.sources.tables import stored

#: Anchors and rows that one task compares at once.
ANCHOR_BLOCK = 1024
ROW_BLOCK = 4096


def packed_products(anchors: np.ndarray, rows: np.ndarray, largest: int) -> np.ndarray:
    """The exact inner product of every anchor with every row, as whole numbers.

    ``largest`` is the largest size of any component. With it added to all of them, no
    component is negative, so the same components of several rows fit side by side into
    one wide number, each in a field that holds any sum. One multiplication
    with an anchor's component then serves all of these rows, and the fields of the
    final sum are their products. The numbers are doubles where 53 bits hold two
    fields, else Python integers.
    """
    size = rows.shape[1]
    bits = max(1, (4 * size * largest * largest).bit_length())
    fields = max(2, 53 // bits)
    kind = np.float64 if fields * bits <= 53 else object
    width = -(-len(rows) // fields)
    raised = np.zeros((fields * width, size), dtype=kind)
    raised[: len(rows)] = rows.astype(kind) + largest
    wide = sum(part * (1 << bits * i) for i, part in enumerate(raised.reshape(fields, width, size)))
    sums = (anchors.astype(kind) + largest) @ wide.T
    if kind is np.float64:
        sums = sums.astype(np.int64)
    mask = (1 << bits) - 1
    unpacked = np.concatenate([(sums >> (bits * i)) & mask for i in range(fields)], axis=1)[:, : len(rows)]
    exact = np.int64 if kind is np.float64 else object
    added = anchors.astype(exact).sum(axis=1)[:, None] + rows.astype(exact).sum(axis=1)[None] + size * largest
    return (unpacked - largest * added).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest allowed scores, equal ones by smaller id."""
    rows, columns = [], []
    for i in np.flatnonzero(allowed.any(axis=1)):
        able = np.flatnonzero(allowed[i])
        if len(able) > k:
            # Whatever is under the k-th highest score can go before ids are compared.
            able = able[scores[i, able] >= np.partition(scores[i, able], -k)[-k]]
        best = able[np.lexsort((ids[able], -scores[i, able]))[:k]]
        rows.append(np.full(len(best), i))
        columns.append(best)
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.zeros(0, int), np.zeros(0, int))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    highest: int = 100,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has vec_id, label and embedding; every component counts as
    floor(scale * x), and a score is the inner product with the anchor. Higher scores
    come first, equal ones by smaller vec_id. An anchor's positives are the first rows
    of its label, without itself. A positive's negatives are the first rows of other
    labels whose score is ``lowest`` to ``highest`` hundredths of the positive's.

    Rows without an id or a label, and those whose vector is missing, empty or has a missing or
    infinite component, take no part. A shorter vector counts as if it went on with
    zeros. Of rows that repeat an id, the first by label and vector counts. Scores have
    to stay under 2^56. Other columns are ignored.

    Anchors and rows are dealt out in blocks by a hash of their ids, so neither a
    frequent label nor a large table makes a large task.
    """
    spark = vectors.sparkSession
    share_package(spark)
    valid = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row = F.struct("label", whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = vectors.where(valid).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    rows = stored(rows.select("vec_id", "row.*"), "whole-vectors")
    count, anchors, size, largest = rows.agg(
        F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()
    if not anchors:
        size, largest = 1, 1
    anchor_blocks, row_blocks = -(-anchors // ANCHOR_BLOCK) or 1, -(-count // ROW_BLOCK) or 1
    rows = rows.withColumn("vector", padded("vector", size, F.lit(0).cast("long")))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    renamed = [F.col(name).alias(f"anchor_{name}") for name in ("vec_id", "label", "vector")]
    asked = rows.where("anchor").select(*renamed, block(anchor_blocks).alias("a"), every(row_blocks).alias("b"))
    others = rows.select("vec_id", "label", "vector", block(row_blocks).alias("b"), every(anchor_blocks).alias("a"))

    def scored(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ids, other_ids = left["anchor_vec_id"].to_numpy(), right["vec_id"].to_numpy()
        scores = packed_products(matrix(left["anchor_vector"]), matrix(right["vector"]), int(largest))
        labels, other_labels = left["anchor_label"].to_pandas().to_numpy(), right["label"].to_pandas().to_numpy()
        return ids, other_ids, scores, labels[:, None] == other_labels[None]

    def first_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _table([], [], [])
        ids, other_ids, scores, same = scored(left, right)
        i, j = _best(scores, other_ids, same & (ids[:, None] != other_ids[None]), positives)
        return _table(ids[i], other_ids[j], scores[i, j])

    def _table(anchor_ids, found, score) -> pa.Table:
        return pa.table({"anchor_id": pa.array(anchor_ids, pa.int64()), "found": pa.array(found, pa.int64()), "score": pa.array(score, pa.int64())})

    order = [F.col("score").desc(), F.col("found")]
    near = asked.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(first_positives, "anchor_id long, found long, score long")
    near = stored(top_k_per_key(near, ["anchor_id"], order, positives), "positives")

    def first_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _negatives(*[[]] * 5)
        ids, other_ids, scores, same = scored(left, right)
        out = []
        for place, wanted in enumerate(left["positives"].to_pylist()):
            for positive in wanted:
                score = scores[place]
                fits = ~same[place] & (100 * score >= lowest * positive["score"]) & (100 * score <= highest * positive["score"])
                _, j = _best(score[None], other_ids, fits[None], negatives)
                out.append((np.full(len(j), ids[place]), np.full(len(j), positive["found"]), other_ids[j], np.full(len(j), positive["score"]), score[j]))
        return _negatives(*(np.concatenate(column) for column in zip(*out)))

    names = ["anchor_id", "positive_id", "found", "positive_score", "score"]

    def _negatives(*columns) -> pa.Table:
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    # At most ``positives`` of them for an anchor.
    known = near.groupBy(F.col("anchor_id").alias("anchor_vec_id")).agg(F.collect_list(F.struct("found", "score")).alias("positives"))
    asked = asked.join(known, "anchor_vec_id")
    hard = asked.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(first_negatives, ", ".join(f"{name} long" for name in names))
    hard = top_k_per_key(hard, ["anchor_id", "positive_id"], order, negatives)
    return hard.select("anchor_id", "positive_id", F.col("position").alias("rank"), F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
