"""Removal of long strings that occur more than once, anywhere in a corpus.

Two equal strings of ``length`` bytes hold the same least hash of a short gram,
their anchor, at the same place. So every start of such a string is handed to
its anchor, and only strings with one anchor have to be compared:

* Neighbouring starts with one anchor are kept together as a *stretch*. Equal
  stretches are found by their digests, without moving any text.
* Where stretches with one anchor differ, at the edges of copies, one text of
  each is fetched. In the order of their suffixes, the nearest smaller positions
  before and after each suffix give its longest previous factor: the most bytes
  that also start at an earlier position. ``length`` or more of them are a repeat.
* An anchor with very many different stretches would make one task long. Its
  strings are counted by their digests instead, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.frames import share_package, whole_text
from clickgraph.llm.shingles import mix
from clickgraph.sources.tables import stored

GRAM = 32
#: Texts around one anchor that are sorted together, a few megabytes.
SORTED_TOGETHER = 2000
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_STRETCH = "doc long, digest long, low long, high long, anchor long, a long, b long"


@cache
def _powers(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = _BASE + 2 * seed
    up, down = (np.full(2 * _CHUNK, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hashes(data: np.ndarray, seed: int, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes, by running sums."""
    up, down = _powers(seed)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every window of ``width`` values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, 1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - width + 1], left[width - 1 : len(values)])


def _stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last start, anchor and two digests of every stretch of a text, in chunks."""
    for at in range(0, len(text) - length + 1, _CHUNK):
        data = np.frombuffer(text, np.uint8)[at : at + _CHUNK + length - 1]
        grams = _hashes(data, 0, GRAM)
        # The place in the low bits: of equal grams the leftmost is the anchor, also in a text that repeats itself.
        place = np.uint64(2 * _CHUNK - 1)
        anchors = _least((grams & ~place) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        low = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        high = np.append(low[1:] - 1, len(anchors) - 1)
        digests = [_digests(data, seed, low, high + length) for seed in (1, 2)]
        yield low + at, high + at, grams[anchors[low] & place].view(np.int64), *digests


def _digests(data: np.ndarray, seed: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each part of the data."""
    up, down = _powers(seed)
    # Hashes of eight bytes at each place, summed by place relative to the start of the part.
    eights = _hashes(data, seed, 8)
    sums = np.append(np.uint64(0), np.cumsum(eights * up[: len(eights)]))
    return mix((sums[ends - 7] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)).view(np.int64)


def suffix_ranks(data: np.ndarray, length: int) -> list[tuple[int, np.ndarray]]:
    """Each position's place in the order of suffixes, cut after 1, 8 and more bytes, at last ``length``.

    Equal numbers mean equal strings. The order by 8 bytes gives that by 24, as a
    string is three thirds, then that by 72 and so on; in data over two million
    bytes, whose ranks need more bits, strings are taken in halves.
    """
    size, bits, parts = 8, *((21, 3) if len(data) < (1 << 21) - 1 else (32, 2))
    padded = np.append(data, np.zeros(size, np.uint8)).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(size):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    orders = [(1, data)]
    while True:
        ranks = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        orders.append((size, ranks))
        if size >= length:
            return orders
        longer = min(parts * size, length)
        key = ranks
        for part in range(1, parts):
            # Parts may overlap, so that any length can be reached.
            step = min(part * size, longer - size)
            key = key << np.uint64(bits)
            key[: len(data) - step] |= ranks[step:] + np.uint64(1)
        size = longer


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value, the index of the nearest smaller one before it, or -1."""
    # Least values of pairs, of fours and so on: climb until one on the left is smaller, then go down to it.
    least = [values]
    while len(least[-1]) > 1:
        even = np.append(least[-1], np.iinfo(values.dtype).max) if len(least[-1]) % 2 else least[-1]
        least[-1] = even
        least.append(even.reshape(-1, 2).min(1))
    found = np.full(len(values), -1)
    who = node = np.arange(len(values))
    for level, lows in enumerate(least):
        hit = (node % 2 == 1) & (lows[node - 1] < values[who])
        at = node[hit] - 1
        for below in reversed(least[:level]):
            at = 2 * at + (below[2 * at + 1] < values[who[hit]])
        found[who[hit]] = at
        who, node = who[~hit], node[~hit] // 2
    return found


def _common(orders: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the strings at ``a`` and ``b`` share from their start, up to ``length``."""
    shared = np.zeros(len(a), np.int64)
    for size, ranks in reversed(orders):
        left = np.arange(len(a))
        while len(left):
            left = left[shared[left] + size <= length]
            left = left[ranks[a[left] + shared[left]] == ranks[b[left] + shared[left]]]
            shared[left] += size
    return shared


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The longest previous factor of each start, up to ``length`` bytes, and where it stands.

    ``starts`` ascend and have ``length`` bytes behind them. Of all earlier
    starts, one of the two nearest in suffix order shares the most bytes. The
    place is -1 where no earlier start shares any.
    """
    orders = suffix_ranks(data, length)
    order = starts[np.argsort(orders[-1][1][starts], kind="stable")]
    before = smaller_before(order)
    after = len(order) - 1 - smaller_before(order[::-1])[::-1]
    factors, places = np.zeros(len(data), np.int64), np.full(len(data), -1)
    for near, some in ((before, before >= 0), (after, after < len(order))):
        here, there = order[some], order[near[some]]
        shared = _common(orders, here, there, length)
        more = shared > factors[here]
        factors[here[more]], places[here[more]] = shared[more], there[more]
    return factors[starts], places[starts]


def _whole_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in a row, where each begins, and all starts with ``length`` bytes of their text behind them."""
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(a, a + n - length + 1) for a, n in zip(offsets, sizes, strict=True)])
    return np.frombuffer(b"".join(texts), np.uint8), offsets, starts


def _repeated_starts(texts: list[bytes], length: int) -> list[tuple[list[int], list[int]]]:
    """For each text, runs of starts whose string occurs again in any, and of those with an earlier one.

    Runs are flat lists of first start and end. Only strings wholly inside a
    text count.
    """
    data, offsets, starts = _whole_starts(texts, length)
    factors, places = previous_factors(data, starts, length)
    repeats = factors >= length
    earlier, again = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    earlier[starts[repeats]] = True
    # Equal strings point from each to the one before, so every one of them is named.
    again[starts[repeats]] = again[places[repeats]] = True

    def runs(marks: np.ndarray) -> list[int]:
        return np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))).tolist()

    return [tuple(runs(marks[a : a + len(text) - length + 1]) for marks in (again, earlier)) for a, text in zip(offsets, texts, strict=True)]


def _repeats_by_digest(texts: DataFrame, length: int) -> DataFrame:
    """What :func:`_repeated_starts` finds, for texts whose anchors have too many of them to be sorted together."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A stretch has under twice the length.
        some = max(1, _CHUNK // (2 * length))
        for batch in batches:
            for first in range(0, len(batch), some):
                part = batch.iloc[first : first + some]
                data, offsets, starts = _whole_starts([bytes(x) for x in part["text"]], length)
                row = np.searchsorted(offsets, starts, "right") - 1
                x, y = (_digests(data, seed, starts, starts + length) for seed in (1, 2))
                yield part.drop(columns="text").iloc[row].assign(at=starts - offsets[row], x=x, y=y)

    strings = stored(texts.mapInPandas(digests, "anchor long, a long, b long, doc long, digest long, low long, at long, x long, y long"), "strings")
    # Most strings occur once; half of the digest is enough to leave them out.
    several = stored(strings.groupBy("x").count().where("count > 1").select("x"), "shared-strings")
    strings = stored(strings.join(several, "x"), "likely-repeats")
    place = F.struct("doc", "digest", "low", "at")
    groups = strings.groupBy("x", "y").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    flat = lambda starts: F.flatten(F.transform(F.sort_array(starts), lambda at: F.array(at, at + 1)))
    found = strings.join(groups, ["x", "y"]).groupBy("anchor", "a", "b")
    return found.agg(flat(F.collect_list("at")).alias("again"), flat(F.collect_list(F.when(place != F.col("first"), F.col("at")))).alias("earlier"))


def drop_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without strings of ``length`` bytes that occur elsewhere.

    Returns the id, ``kept`` (the remaining UTF-8 bytes), n_bytes, n_removed and
    n_spans (maximal removed runs). With ``keep_first`` the first occurrence
    stays, in the order of document ids and positions; otherwise all go.
    Strings are judged on the input, may overlap, and never cross documents.

    Missing texts count as empty; texts under ``length`` bytes stay whole. Rows
    without an id come first. Rows that repeat an id and text are copies of each
    other. Other columns are left out.
    """
    share_package(docs.sparkSession)
    body = whole_text(text)
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64(body).alias("digest"), body.alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [(row, *x) for row, value in enumerate(part["text"]) for x in _stretches(value.encode(), length)]
                if found:
                    rows = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
                    columns = {name: np.concatenate([x[i] for x in found]) for i, name in enumerate(["low", "high", "anchor", "a", "b"], 1)}
                    yield pd.DataFrame({"doc": part["doc"].to_numpy()[rows], "digest": part["digest"].to_numpy()[rows], **columns})

    stretches = stored(docs.mapInPandas(cut, _STRETCH), "stretches")
    first = F.min(F.struct("doc", "digest", "low", "high")).alias("first")
    kinds = stored(stretches.groupBy("anchor", "a", "b").agg(F.count("*").alias("n"), first), "stretch-kinds")

    # Anchors with several kinds of stretches: fetch one text of each kind.
    several = stored(kinds.groupBy("anchor").count().where("count > 1"), "shared-anchors")

    def fetch(anchors: DataFrame) -> DataFrame:
        wanted = kinds.join(anchors.select("anchor"), "anchor").select("anchor", "a", "b", "first.*")
        by_doc = wanted.groupBy("doc", "digest").agg(F.collect_list(F.struct("anchor", "a", "b", "low", "high")).alias("parts"))
        parts = docs.join(by_doc, ["doc", "digest"]).select("doc", "digest", F.encode("text", "UTF-8").alias("text"), F.explode("parts").alias("p"))
        text = F.substring("text", F.col("p.low") + 1, F.col("p.high") - F.col("p.low") + length).alias("text")
        # Repeated rows give their texts more than once.
        return parts.select("p.anchor", "p.a", "p.b", "doc", "digest", "p.low", text).dropDuplicates(["anchor", "a", "b"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            # Some hundred texts at a time sort faster than all at once.
            for at in range(0, len(batch), 500):
                held = pd.concat([held, batch.iloc[at : at + 500]])
                # The last anchor may go on behind.
                last = held["anchor"] == held["anchor"].iloc[-1]
                if not last.all():
                    yield found(held[~last])
                    held = held[last]
        if len(held):
            yield found(held)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        runs = _repeated_starts([bytes(x) for x in rows["text"]], length)
        return rows[["anchor", "a", "b"]].assign(again=[x for x, _ in runs], earlier=[x for _, x in runs])

    ordered = fetch(several.where(F.col("count") <= SORTED_TOGETHER)).repartition("anchor").sortWithinPartitions("anchor", "doc", "digest", "low")
    edges = ordered.mapInPandas(compare, "anchor long, a long, b long, again array<long>, earlier array<long>")
    crowded = several.where(F.col("count") > SORTED_TOGETHER)
    if crowded.head(1):
        edges = edges.unionByName(_repeats_by_digest(fetch(crowded), length))
    edges = stored(edges.where("size(again) > 0"), "stretch-edges")

    kinds = kinds.join(edges, ["anchor", "a", "b"], "left").where("n > 1 OR again IS NOT NULL")
    kinds = stored(kinds.select("anchor", "a", "b", "n", "first", "again", "earlier"), "repeated-kinds")
    whole = F.array(F.lit(0).cast("long"), F.col("high") - F.col("low") + 1)
    is_first = (F.col("first.doc") == F.col("doc")) & (F.col("first.digest") == F.col("digest")) & (F.col("first.low") == F.col("low"))
    if keep_first:
        runs = F.when(is_first, F.coalesce("earlier", F.array().cast("array<bigint>"))).otherwise(whole)
    else:
        runs = F.when(F.col("n") > 1, whole).otherwise(F.col("again"))
    gone = (
        stretches.join(kinds, ["anchor", "a", "b"])
        .select("doc", "digest", F.struct("low", runs.alias("runs")).alias("gone"))
        .where("size(gone.runs) > 0")
        .groupBy("doc", "digest").agg(F.collect_list("gone").alias("gone"))
        .select("doc", "digest", F.transform("gone", lambda x: x["low"]).alias("lows"), F.transform("gone", lambda x: x["runs"]).alias("runs"))
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, value, lows, runs in batch[["doc", "text", "lows", "runs"]].itertuples(index=False):
                value = value.encode()
                if lows is None:
                    rows.append((doc, value, len(value), 0, 0))
                    continue
                data = np.frombuffer(value, np.uint8)
                # Each run of starts covers the strings that begin there.
                edges = np.concatenate([np.asarray(run) + low for low, run in zip(lows, runs, strict=True)])
                change = np.bincount(edges[::2], minlength=len(data) + 1) - np.bincount(edges[1::2] + length - 1, minlength=len(data) + 1)
                covered = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
                rows.append((doc, data[~covered].tobytes(), len(data), int(covered.sum()), spans))
            yield pd.DataFrame(rows, columns=["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    left = docs.join(gone, ["doc", "digest"], "left").mapInPandas(remove, "doc long, kept binary, n_bytes long, n_removed long, n_spans long")
    return left.withColumn("doc", F.when(F.col("doc") > -(2**63), F.col("doc"))).withColumnRenamed("doc", doc_id)
