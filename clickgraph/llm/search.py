"""Ranked search for texts: the documents whose words answer each query best."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.frames import share_package
from clickgraph.operators.topk import top_k_per_key
from clickgraph.sources.tables import stored

#: Every byte as it stands in a term: A-Z in lower case, other ASCII signs as a blank.
_IN_TERM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Terms that one reading of the documents looks for, and columns of one table in a task.
MOST_TERMS = 100_000
MOST_COLUMNS = 8192
#: Documents in one task's table, and roughly in one block of a posting list.
DOCUMENTS = 2048
BLOCK = 256


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_IN_TERM).split()


class PostingLists:
    """The posting lists of some documents, each cut into blocks of similar documents.

    ``impacts`` has what each term (a column) counts in each document (a row). A block is
    kept with the highest impact that each term has anywhere in it. No document of
    the block can score more than these would together. Lists are cut when they are first used.
    """

    def __init__(self, impacts: np.ndarray):
        self.impacts = impacts
        self.highest = impacts.max(axis=0).astype(np.int64)
        self.lengths = np.count_nonzero(impacts, axis=0)
        self._lists: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents of each block of a term's list, and the blocks' highest impacts."""
        if term not in self._lists:
            docs = np.flatnonzero(self.impacts[:, term])
            own = self.impacts[docs]
            # Every document joins the one of some evenly drawn members that it is most like.
            drawn = own[::BLOCK].astype(np.float32)
            drawn /= np.linalg.norm(drawn, axis=1, keepdims=True)
            nearest = np.argmax(own.astype(np.float32) @ drawn.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self._lists[term] = np.split(docs[order], starts[1:]), np.maximum.reduceat(own[order], starts, axis=0)
        return self._lists[term]

    def able(self, term: int, columns: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
        """Documents of a term's list, without the blocks in which none can score ``least``.

        A list no longer than a block is scored whole; that takes less than its highest impacts would.
        """
        if self.lengths[term] <= BLOCK:
            return np.flatnonzero(self.impacts[:, term])
        blocks, summaries = self.blocks(term)
        possible = summaries[:, columns].astype(np.int64) @ weights >= least
        return np.concatenate([docs for docs, reach in zip(blocks, possible) if reach] or [np.zeros(0, int)])

    def search(self, columns: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents that score ``least`` or more, with their scores.

        ``least`` may be raised by sending a higher one. Lists are read from the one that
        can add most; the search ends when the lists left can't add up to ``least``.
        """
        gains = self.highest[columns] * weights
        order = np.argsort(-gains, kind="stable")
        left = np.cumsum(gains[order][::-1])[::-1]
        seen = np.zeros(len(self.impacts), bool)
        for place, most in zip(order, left):
            if most < least:
                return
            docs = self.able(int(columns[place]), columns, weights, least)
            docs = docs[~seen[docs]]
            if not len(docs):
                continue
            seen[docs] = True
            scores = self.impacts[np.ix_(docs, columns)].astype(np.int64) @ weights
            good = scores >= least
            least = (yield docs[good], scores[good]) or least


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """The queries with their terms, as many at a time as have ``MOST_TERMS`` different ones."""
    block, known = [], set()
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        counted = Counter(terms(text))
        if block and len(known | counted.keys()) > MOST_TERMS:
            yield block
            block, known = [], set()
        block.append((item_id, counted))
        known |= counted.keys()
    yield block


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest scores for every item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term weighs more the fewer documents
    have it, and counts more the more often and the shorter the document, up to a limit.
    All is whole numbers: with N documents that have terms, L terms in all of them and df
    documents with this one, its weight is floor(1000 ln((2N + 2) / (2df + 1))). Occurring tf times
    among n terms, it counts 10^9 tf div (1000 tf + 12 m), with m = 75 + 25 n N div L.
    A score adds up weight times count over the item's terms, repeats included. Equal
    scores go to the smaller doc_id, and documents without a score above 0 are left out.

    The result is exact: blocks of documents are skipped only if no document in them can reach
    the k-th best score found so far. Documents are searched in the tasks that hold them,
    so a very common term makes no large task. Missing and empty texts have no terms. Rows
    without a doc_id take no part; a repeated row is a document of its own, and so is a repeated item.
    Texts of any length are read whole. Other columns are ignored. The items are read through the driver,
    with one reading of the documents for every ``MOST_TERMS`` different terms in them.
    """
    share_package(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in _item_blocks(items):
        part = _search(docs, block, k, items.schema["item_id"].dataType.simpleString())
        found = part if found is None else found.union(part)
    return found


def _search(docs: DataFrame, items: list[tuple[object, Counter]], k: int, id_type: str) -> DataFrame:
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(counted for _, counted in items))))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch["text"]:
                found = terms(text.as_py())
                known = Counter(filter(numbers.__contains__, found))
                sizes.append(len(found))
                held.append([numbers[term] for term in known])
                times.append(list(known.values()))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "times"])

    counted = stored(docs.mapInArrow(count, "doc_id long, size long, terms array<int>, times array<long>").where("size > 0"), "postings")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("size")).first()
    # One row for each term of the items.
    having = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in having.items()}
    queries = []
    for item, (_, wanted) in enumerate(items):
        known = [(numbers[term], times * weight[numbers[term]]) for term, times in wanted.items() if weight.get(numbers[term])]
        if known:
            queries.append((item, *np.array(known, np.int64).T))
    groups, columns = [], set()
    for query in queries:
        if not groups or len(columns | set(query[1].tolist())) > MOST_COLUMNS:
            groups.append([])
            columns = set()
        groups[-1].append(query)
        columns |= set(query[1].tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, *_ in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                ids, sizes = part["doc_id"].to_numpy(), part["size"].to_numpy()
                rows = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(part["terms"]).to_numpy())
                held, times = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
                length = 75 + 25 * sizes * n_docs // n_terms
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[rows])
                for group in groups:
                    _search_part(group, ids, rows, held, impact, best)
        out = [(np.full(len(ids), item), ids, scores) for item, (ids, scores) in best.items()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], ["item", "doc_id", "score"])

    def _search_part(group, ids, rows, held, impact, best) -> None:
        columns = np.unique(np.concatenate([query[1] for query in group]))
        place = np.full(len(numbers), -1)
        place[columns] = np.arange(len(columns))
        wanted = place[held] >= 0
        impacts = np.zeros((len(ids), len(columns)), np.int32)
        impacts[rows[wanted], place[held[wanted]]] = impact[wanted]
        lists = PostingLists(impacts)
        for item, known, weights in group:
            top_ids, top_scores = best[item]
            least = lambda: int(top_scores[-1]) if len(top_scores) == k else 1
            search = lists.search(place[known], weights, least())
            more = next(search, None)
            while more is not None:
                all_ids, all_scores = np.concatenate([top_ids, ids[more[0]]]), np.concatenate([top_scores, more[1]])
                first = np.lexsort((all_ids, -all_scores))[:k]
                top_ids, top_scores = all_ids[first], all_scores[first]
                try:
                    more = search.send(least())
                except StopIteration:
                    more = None
            best[item] = top_ids, top_scores

    found = counted.mapInArrow(search, "item long, doc_id long, score long")
    best = top_k_per_key(found, ["item"], [F.col("score").desc(), F.col("doc_id")], k)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"item long, item_id {id_type}")
    return best.join(F.broadcast(names), "item").select("item_id", F.col("position").alias("rank"), "doc_id", "score")
