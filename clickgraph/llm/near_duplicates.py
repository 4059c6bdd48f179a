"""Groups of documents that are nearly the same, by the similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from clickgraph.llm.components import connected_components
from clickgraph.llm.frames import share_package, whole_text
from clickgraph.llm.shingles import SLOTS, band_keys, shingle_set, signature
from clickgraph.sources.tables import stored

#: Slots in a band. 25 bands of five miss a pair of similarity 0.85 about once in two million, of 0.8 once in 19,000.
BAND_ROWS = 5
#: Documents in each bucket that all others in it are compared with.
HUBS = 3
#: Shingles that a task compares with each other, or with as many others: a few thousand documents.
BLOCK_SHINGLES = 500_000


def _sketch(docs: DataFrame) -> DataFrame:
    """Set size, digest of the set, slots in 16 bits each, and band keys of every document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                if len(shingles):
                    slots = signature(shingles)
                    short = (slots * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16)
                    digest = blake2b(shingles.tobytes(), digest_size=16).digest()
                    rows.append((len(shingles), digest, short.tobytes(), band_keys(slots, BAND_ROWS)))
                else:
                    rows.append((0, None, None, None))
            sketched = pd.DataFrame(rows, columns=["n_shingles", "digest", "slots", "bands"], index=batch.index)
            yield pd.concat([batch[["doc"]].astype("Int64"), sketched], axis=1)

    return docs.mapInPandas(sketch, "doc long, n_shingles long, digest binary, slots binary, bands array<long>")


@F.pandas_udf(IntegerType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Slots in which two signatures agree."""
    if not len(a):
        return pd.Series([], dtype="int32")
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, SLOTS) for x in (a, b))
    return pd.Series((left == right).sum(1).astype(np.int32))


def _least_agreement(percent: int) -> float:
    """The fewest slots in which sets this similar agree, six standard deviations allowed."""
    share = percent / 100
    return SLOTS * share - 6 * (SLOTS * share * (1 - share)) ** 0.5


def _likely(pairs: DataFrame, slots: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures don't rule out the similarity."""
    a = slots.select(F.col("doc").alias("a"), F.col("slots").alias("slots_a"), F.col("n_shingles").alias("n_a"))
    b = slots.select(F.col("doc").alias("b"), F.col("slots").alias("slots_b"), F.col("n_shingles").alias("n_b"))
    sized = pairs.join(a, "a").join(b, "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return sized.select("a", "b", _agreement("slots_a", "slots_b").alias("agree")).where(F.col("agree") >= _least_agreement(percent))


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        found, last, left = [], None, None
        for x, y in zip(a, b, strict=True):
            if x is not last:
                last, left = x, shingle_set(x)
            right = shingle_set(y)
            both = len(np.intersect1d(left, right, assume_unique=True))
            found.append(100 * both >= percent * (len(left) + len(right) - both))
        return pd.Series(found, dtype=bool)

    a = docs.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    b = docs.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, "a").where(alike("text_a", "text_b")).select("a", "b")


def _joining_links(ids: np.ndarray, groups: np.ndarray, side: np.ndarray, band: int, bands: np.ndarray, slots: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between members of one bucket that join two groups, as pairs of ids.

    Members outside the largest group are compared with all that are in another. A
    pair that also shares a lower band is left to it, and so is one that earlier links have joined.
    """
    groups, sizes = groups.copy(), np.array([len(s) for s in sets])
    names, counts = np.unique(groups, return_counts=True)
    inside = groups == names[counts.argmax()]
    across, places = side.any(), np.arange(len(ids))
    for i in np.flatnonzero(~inside):
        apart = (groups != groups[i]) & (inside | (places > i))
        if across:
            apart &= side != side[i]
        others = np.flatnonzero(apart)
        least, most = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * least >= percent * most]
        others = others[~(bands[others, :band] == bands[i, :band]).any(axis=1)]
        others = others[(slots[others] == slots[i]).sum(axis=1) >= _least_agreement(percent)]
        if not len(others):
            continue
        all_sets = np.concatenate([sets[j] for j in others])
        found = sets[i][np.minimum(np.searchsorted(sets[i], all_sets), sizes[i] - 1)] == all_sets
        both = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        for j in others[100 * both >= percent * (sizes[i] + sizes[others] - both)]:
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                yield ids[i], ids[j]


def _missed_links(members: DataFrame, chosen: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different groups, as far as they join groups.

    ``members`` has band, key, doc and group. A bucket with many shingles is split into blocks, and
    every two blocks are compared in a task of their own; small buckets share tasks.
    Pairs are compared inside the tasks, on their full sets, and never become rows.
    """

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingle_set(text).tobytes() for text in batch["text"]]})

    open_docs = stored(members.select("doc").distinct(), "open-documents")
    # A repeated row has the same id and, as one document stands for each set, the same digest.
    texts = docs.join(open_docs, "doc", "left_semi").mapInPandas(full_sets, "doc long, shingles binary").distinct()
    texts = texts.join(chosen.select("doc", "n_shingles", "slots", "bands"), "doc").where(F.length("shingles") == 8 * F.col("n_shingles"))
    texts = stored(texts, "open-sets")
    sized = members.join(texts.select("doc", "n_shingles"), "doc")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    buckets = stored(sized.groupBy("band", "key").agg(blocks, F.sum("n_shingles").alias("weight")), "open-buckets")
    parts = (buckets.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES + 1
    dealt = members.join(buckets, ["band", "key"]).withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    a, b = F.least("own", "other"), F.greatest("own", "other")
    part = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band", "key"), F.lit(parts))).otherwise(F.xxhash64("band", "key", a, b))
    dealt = dealt.select(part.alias("part"), "band", "key", a.alias("x"), b.alias("y"), (F.col("own") > F.col("other")).alias("side"), "doc", "group")
    dealt = dealt.join(texts.drop("n_shingles"), "doc")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("band", "key", "x", "y", "doc")])
        keys = np.stack([table[name].to_numpy() for name in ("band", "key", "x", "y")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        found = []
        for start, end in zip([0, *cuts], [*cuts, table.num_rows]):
            rows = table.slice(start, end - start)
            bands = np.array(rows["bands"].to_pylist(), np.int64)
            slots = np.frombuffer(b"".join(rows["slots"].to_pylist()), np.uint16).reshape(-1, SLOTS)
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
            given = (rows[name].to_numpy() for name in ("doc", "group", "side"))
            found += _joining_links(*given, int(keys[0, start]), bands, slots, sets, percent)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return dealt.groupBy("part").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document: its id, n_shingles, component_id and kept.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. A group is everything linked
    directly or through others; ``component_id`` is its smallest id, and only
    that document is ``kept``. A text under five words is one shingle. Texts
    without words are linked with nothing, nor are rows without an id, which
    are kept. Rows that repeat an id count as one document. Other columns are
    left out.

    Equal sets are merged first, so copies cost one row each. Signatures are
    put into a bucket for each of their bands, and the members of a bucket are
    paired with a few hubs only. Links are confirmed on the full sets, first the
    likeliest of each document. What the hubs may have missed is then looked
    for where it matters: between members of a bucket that are not yet in one
    group.
    """
    share_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), whole_text(text).alias("text"))
    sketches = stored(_sketch(docs), "sketches")
    sets = sketches.where("digest IS NOT NULL AND doc IS NOT NULL")
    classes = sets.groupBy("digest").agg(F.min("doc").alias("doc"))
    # One document stands for all with its set.
    chosen = stored(sets.join(classes, ["digest", "doc"], "left_semi").dropDuplicates(["doc", "digest"]), "distinct-sets")
    slots = chosen.select("doc", "slots", "n_shingles")

    members = chosen.select("doc", F.posexplode("bands").alias("band", "key"))
    hubs = [F.min_by("doc", F.xxhash64(F.lit(i), "doc")).alias(f"hub{i}") for i in range(1, HUBS)]
    buckets = members.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("doc").alias("hub0"), *hubs).where("n > 1")
    buckets = stored(buckets, "buckets")
    full = stored(members.join(buckets, ["band", "key"]), "bucket-members")
    stars = full.select(F.explode(F.array(*[f"hub{i}" for i in range(HUBS)])).alias("a"), F.col("doc").alias("b")).where("a != b")
    likely = stored(_likely(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), slots, percent), "likely-pairs")

    best = likely.groupBy("b").agg(F.max_by("a", F.struct("agree", -F.col("a"))).alias("a")).select("a", "b")
    links = stored(_confirmed(best, docs, percent), "links")
    groups = stored(connected_components(links), "groups")

    # Buckets whose members are in several groups.
    group = groups.select(F.col("id").alias("doc"), "component")
    placed = full.select("band", "key", "doc").join(group, "doc", "left").select("band", "key", "doc", F.coalesce("component", "doc").alias("group"))
    placed = stored(placed, "bucket-groups")
    mixed = placed.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    open_members = placed.join(stored(mixed.select("band", "key"), "mixed-buckets"), ["band", "key"])
    links = stored(links.union(_missed_links(open_members, chosen, docs, percent)), "links")
    groups = connected_components(links)

    by_set = classes.join(groups, F.col("doc") == F.col("id"), "left").select("digest", F.coalesce("component", "doc").alias("component"))
    result = sketches.select("doc", "n_shingles", "digest").join(stored(by_set, "groups-by-set"), "digest", "left")
    component = F.coalesce("component", "doc")
    return result.select(
        F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept")
    )
