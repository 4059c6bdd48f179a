"""Finding test items that leaked into training documents, edited copies included.

An alignment of the words decides, so a copy with changed, added or missing
words is found as well. To reach a given score, a passage must share a certain
number of pairs of neighbouring words with the item, so only passages that do
are aligned, and no copy with that score is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.frames import share_package, whole_text
from clickgraph.llm.shingles import ngram_hashes
from clickgraph.sources.tables import stored

#: Shorter items can't be told from ordinary phrases.
LEAST_WORDS = 5
#: Items are sent to every task in blocks of about so many words, each a pass over the documents.
BLOCK = 5_000_000
#: Long documents are searched in parts of so many words.
PART = 1 << 17
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def plain_words(text: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.lower().encode().translate(None, _MARKS).split()


def align(item: list[bytes], passage: list[bytes]) -> tuple[int, int]:
    """The best Smith-Waterman score of two word lists, and where it first ends in the passage.

    An equal word counts 1; a different, added or missing one costs 1.
    """
    numbers = {word: i for i, word in enumerate(dict.fromkeys(item))}
    target = np.array([numbers.get(word, -1) for word in passage])
    steps = np.arange(len(target) + 1)
    row, best, end = np.zeros(len(target) + 1, np.int64), 0, 0
    for word in item:
        score = np.zeros_like(row)
        score[1:] = np.maximum(row[:-1] + np.where(target == numbers[word], 1, -1), row[1:] - 1)
        # A word missing from the item: the best score to the left, less the steps from there.
        row = np.maximum.accumulate(np.maximum(score, 0) + steps) - steps
        top, at = int(row.max()), int(row.argmax())
        if top > best or (top == best and at < end):
            best, end = top, at
    return best, end


class _Index:
    """Items by their pairs of neighbouring words, to find passages that may be copies.

    A score of s takes s more equal words than errors, so at least s - 1 pairs
    of the item are left whole, within twice the item's words less s. Of these,
    up to half may be an item's commonest pairs, which are not looked up; all
    others must still be there.
    """

    def __init__(self, items: list[tuple[int, str]], min_score: float) -> None:
        self.items = items
        pairs = [ngram_hashes(plain_words(text), 2) for _, text in items]
        sizes = np.array([len(x) + 1 for x in pairs])
        scores = np.maximum(np.ceil(sizes * min_score - 1e-9).astype(np.int64), 1)
        spared = np.clip(scores - 3, 0, (scores - 1) // 2)
        #: For each item, the shared pairs that a copy has at least, and the words it has at most.
        self.least, self.width = np.maximum(scores - 1 - spared, 1), 2 * sizes - scores
        _, kinds, counts = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        common = np.split(counts[kinds], np.cumsum(sizes - 1)[:-1])
        kept = [np.unique(x[np.argsort(n, kind="stable")[: len(x) - out]]) for x, n, out in zip(pairs, common, spared, strict=True)]
        hashes, owners = np.concatenate(kept), np.repeat(np.arange(len(kept)), [len(x) for x in kept])
        order = np.argsort(hashes, kind="stable")
        self.owners = owners[order]
        self.known, self.first = np.unique(hashes[order], return_index=True)
        self.number = np.diff(np.append(self.first, len(order)))

    def passages(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Stretches that may hold a copy: place of the item, first word and end."""
        hashes = ngram_hashes(words, 2)
        found = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.flatnonzero(self.known[found] == hashes)
        number = self.number[found[hits]]
        # Every hit once for each item that has the pair.
        steps = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        owner, at = self.owners[np.repeat(self.first[found[hits]], number) + steps], np.repeat(hits, number)
        order = np.argsort(owner, kind="stable")
        owner, at = owner[order], at[order]
        last = np.arange(len(owner)) + self.least[owner] - 1
        inside = np.flatnonzero(last < len(owner))
        last = last[inside]
        near = (owner[last] == owner[inside]) & (at[last] - at[inside] + 2 <= self.width[owner[inside]])
        inside, last = inside[near], last[near]
        width = self.width[owner[inside]]
        starts, ends = np.maximum(at[last] + 2 - width, 0), np.minimum(at[inside] + width, len(words))
        # Overlapping stretches of one item merge.
        new = np.append(True, (owner[inside][1:] != owner[inside][:-1]) | (starts[1:] > ends[:-1]))[: len(inside)]
        first = np.flatnonzero(new)
        final = np.append(first[1:], len(inside))[: len(first)] - 1
        yield from zip(owner[inside][first].tolist(), starts[first].tolist(), ends[final].tolist(), strict=True)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items that are long enough, in blocks."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        n = len(plain_words(text))
        if n >= LEAST_WORDS:
            block.append((item, text))
            size += n
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _matches(docs: DataFrame, index: _Index, min_score: float) -> DataFrame:
    """Aligned passages with a sufficient score: doc, item, score, end."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        widest = int(index.width.max())
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"].astype(object), batch["text"], strict=True):
                words = plain_words(text)
                for at in range(0, len(words), PART):
                    part = words[at : at + PART + widest]
                    for place, a, b in index.passages(part):
                        item, body = index.items[place]
                        target = plain_words(body)
                        score, end = align(target, part[a:b])
                        if score / len(target) >= min_score:
                            rows.append((None if pd.isna(doc) else int(doc), item, score / len(target), at + a + end))
            yield pd.DataFrame(rows, columns=["doc", "item", "score", "end"]).astype({"doc": "Int64"})

    return docs.mapInPandas(find, "doc long, item long, score double, end long")


def find_leaks(
    docs: DataFrame, items: DataFrame, min_score: float = 0.6, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Documents that hold a test item: doc_id, item_id, score and end_word.

    ``score`` is the alignment score over the item's words: 1 for an exact
    copy, 0.6 if one word in five was replaced. ``end_word`` is the place of the
    word after the passage. Each pair is returned once, with the first of its
    best passages. All passages with ``min_score`` are found, except those that
    share no two neighbouring words with the item, whose score is one word.

    Case and punctuation don't matter. Items under five words are not searched,
    as they can't be told from ordinary phrases; missing texts match nothing. A
    document without an id is reported under null. Repeated rows change nothing,
    and other columns are left out. An empty table on either side gives no rows.
    """
    share_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), whole_text(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item"), whole_text(text).alias("text")).where("item IS NOT NULL")
    found = docs.sparkSession.createDataFrame([], "doc long, item long, score double, end long")
    for block in _blocks(items):
        found = found.union(stored(_matches(docs, _Index(block, min_score), min_score), "leak-passages"))
    best = F.min(F.struct((-F.col("score")).alias("minus"), "end")).alias("best")
    return found.groupBy("doc", "item").agg(best).select(
        F.col("doc").alias(doc_id), F.col("item").alias(item_id), (-F.col("best.minus")).alias("score"), F.col("best.end").alias("end_word")
    )


def drop_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.6) -> DataFrame:
    """``docs`` without those that hold a test item.

    Rows without an id are told apart by nothing, so one leak among them drops
    them all.
    """
    leaked = stored(find_leaks(docs, items, min_score).select(F.col("doc_id").alias("leaked")).distinct(), "leaks")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked"]), "left_anti")
