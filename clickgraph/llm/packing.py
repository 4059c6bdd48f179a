"""Packing documents into training sequences of a fixed length, with little waste.

Documents of one length are alike, so the packing is worked out on the counts
of each length: at most ``capacity`` numbers, however large the corpus is. The
plan says which sequence the n-th piece of a length goes to. Pieces are numbered
by length where they are made, part by part, so each finds its place without
meeting the others of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickgraph.llm.frames import share_package, whole_text
from clickgraph.llm.tokens import encoder
from clickgraph.sources.tables import stored


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those over ``capacity``.

    One row a piece: doc_id, piece, start, length, ids_crc32 and ids (little-endian
    unsigned 32-bit integers), with the part that made it and its number, from 0,
    among that part's pieces of this length. A missing or empty text gives one piece holding the end id. Repeated rows give repeated pieces; other columns are left out.
    """
    end = np.array([end_id], "<u4").tobytes()

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, number long"
    names = [column.split()[0] for column in columns.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first in range(0, len(batch), 500):
                some, rows = batch.iloc[first : first + 500], []
                for doc, encoded in zip(some["doc"].astype(object), encoder(tokenizer)(some["text"]), strict=True):
                    ids = encoded + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut_ids = ids[at : at + 4 * capacity]
                        length = len(cut_ids) // 4
                        rows.append((None if pd.isna(doc) else int(doc), piece, at // 4, length, zlib.crc32(cut_ids), cut_ids, part, made[length]))
                        made[length] += 1
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    share_package(docs.sparkSession)
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), whole_text(text).alias("text"))
    return source.mapInPandas(cut, columns)


class Plan:
    """Where the pieces of each length go.

    A placement is (length, first rank, first sequence, pieces in each
    sequence, offset): pieces from that rank on fill sequence after sequence.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.placements: list[tuple[int, int, int, int, int]] = []
        self._left = {length: n for length, n in counts.items() if n}
        self._rank = dict.fromkeys(counts, 0)
        #: Open sequences as (room, first, number), by room.
        self._open: list[tuple[int, int, int]] = []
        self._fix_dominating()
        self._best_fit()

    def _open_new(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def _put(self, length: int, each: int, first: int, number: int, offset: int) -> None:
        """Put ``each`` pieces of a length into every one of ``number`` sequences."""
        self.placements.append((length, self._rank[length], first, each, offset))
        self._rank[length] += each * number
        self._left[length] -= each * number
        if not self._left[length]:
            del self._left[length]

    def _fix_dominating(self) -> None:
        """Fix pairs that are at least as good as anything else for their longer piece.

        A pair that fills a sequence dominates every other set with that piece:
        whatever else would join it could take the partner's place elsewhere.
        The same holds for the longest partner that fits, if no three pieces fit
        and no two that do are longer together. If nothing fits, the piece stays
        alone. What is fixed shrinks the instance without making the best
        packing worse.
        """
        for length in sorted(self._left, reverse=True):
            partner = self.capacity - length
            if length in self._left and partner in self._left and partner <= length:
                self._fix(length, partner)
        for length in sorted(self._left, reverse=True):
            while length in self._left:
                rest = sorted(self._left)
                # The pieces that fit, other than the piece itself.
                fits = [x for x in rest[: bisect_left(rest, self.capacity - length + 1)] if self._left[x] > (x == length)]
                if fits and self._longest_others(fits, length) > fits[-1]:
                    break
                self._fix(length, fits[-1] if fits else None)

    def _longest_others(self, fits: list[int], length: int) -> int:
        """The most tokens of two pieces that fit beside one of ``length``; the whole room if three fit."""
        room = self.capacity - length
        least = [x for x in fits[:3] for _ in range(min(3, self._left[x] - (x == length)))][:3]
        if len(least) == 3 and sum(least) <= room:
            return room
        longest, low, high = 0, 0, len(fits) - 1
        while low <= high:
            total = fits[low] + fits[high]
            if total > room:
                high -= 1
                continue
            if low < high or self._left[fits[low]] - (fits[low] == length) > 1:
                longest = max(longest, total)
            low += 1
        return longest

    def _fix(self, length: int, partner: int | None) -> None:
        """Close as many sequences with this pair as there are pieces for."""
        if partner is None:
            number = self._left[length]
            self._put(length, 1, self._open_new(number), number, 0)
        elif partner == length:
            number = self._left[length] // 2
            if number:
                self._put(length, 2, self._open_new(number), number, 0)
        else:
            number = min(self._left[length], self._left[partner])
            first = self._open_new(number)
            self._put(length, 1, first, number, 0)
            self._put(partner, 1, first, number, length)

    def _best_fit(self) -> None:
        """Longest pieces first, each into the open sequence with the least room that takes it."""
        for length in sorted(self._left, reverse=True):
            while length in self._left:
                at = bisect_left(self._open, (length, -1, -1))
                if at < len(self._open):
                    room, first, number = self._open.pop(at)
                else:
                    room, number = self.capacity, -(-self._left[length] // (self.capacity // length))
                    first = self._open_new(number)
                # A sequence that took a piece has the least room, so it is filled up first.
                each = min(room // length, self._left[length])
                used = min(number, self._left[length] // each)
                self._put(length, each, first, used, self.capacity - room)
                if room > each * length:
                    insort(self._open, (room - each * length, first, used))
                if used < number:
                    insort(self._open, (room, first + used, number - used))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of ``capacity`` tokens.

    ``pieces`` are those of :func:`cut_pieces`, with a length of 1 to ``capacity``
    (others raise an error). They are read twice, so they should be a stored table.
    Sequences are filled without gaps from offset 0. Repeated rows get places of
    their own. An empty table gives an empty result.
    """
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row for each length.
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}
    for length in totals:
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece has {length} tokens; 1 to {capacity} fit")
    plan = Plan(totals, capacity)
    # Placements by length and first rank, to be found by binary search.
    table = np.array(sorted(plan.placements), np.int64).reshape(-1, 5)
    starts = table[:, 0] * (1 << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = table[np.searchsorted(starts, length.to_numpy() * (1 << 48) + rank.to_numpy(), "right") - 1]
        sequence, slot = np.divmod(rank.to_numpy() - at[:, 1], at[:, 3])
        return pd.DataFrame({"sequence_id": at[:, 2] + sequence, "offset": at[:, 4] + slot * at[:, 0]})

    # A row for each length of each part: Spark sends it to the pieces while it is small,
    # and otherwise no key has more pieces than one part made.
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    before = stored(counts.select("length", "part", earlier.alias("before")), "pieces-before")
    placed = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("number")))
    kept = [name for name in pieces.columns if name not in ("part", "number")]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The packing of whole documents: the pieces of :func:`cut_pieces` with sequence_id and offset.

    The ids of a sequence, in the order of their offsets, are what a model is trained on.
    """
    return pack(stored(cut_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
