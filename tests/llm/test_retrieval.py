"""Search, hard negatives and near vectors against plain Python on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickgraph.llm import search
from clickgraph.llm.hard_negatives import hard_negatives, packed_products
from clickgraph.llm.near_vectors import near_vectors
from clickgraph.llm.search import search_documents

VECTORS = "vec_id long, embedding array<float>, label int, id long, score long"
NAN, INF = float("nan"), float("inf")
#: Rows that take no part.
UNUSABLE = [None, [], [0.5, None, 0.1], [NAN, 0.1, 0.2], [0.1, INF, 0.2], [-INF]]


def vectors(spark, rows):
    """Vectors with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], label, 7, None) for i, v, label in rows], VECTORS)


@pytest.mark.parametrize("largest", [1, 3, 200, 40_000, 2**26])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(largest)
    for n in (1, 2, 7):
        a, b = draw.integers(-largest, largest + 1, (3, 9)), draw.integers(-largest, largest + 1, (n, 9))
        assert (packed_products(a, b, largest) == a @ b.T).all()


def negatives_by_hand(rows, k=5):
    """Rows of (anchor, positive, rank, negative, positive score, negative score)."""
    whole = {i: (label, [math.floor(256 * x) for x in np.float32(v).astype(float)]) for i, v, label in rows}
    out = set()
    for anchor in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(whole[anchor][1], v)) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != anchor and whole[i][0] == whole[anchor][0]][:k]:
            fits = [i for i in order if whole[i][0] != whole[anchor][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:k], 1)}
    return out


def test_hard_negatives_match_plain_python(spark):
    draw = random.Random(3)
    # Few different components, so that many scores are equal, and one label with most of the rows.
    rows = [(i, [draw.choice([-0.5, 0.25, 0.5, 1]) for _ in range(6)], draw.choice([1, 1, 1, 2, 3])) for i in range(150)]
    unused = [(200 + i, v, 1) for i, v in enumerate(UNUSABLE)] + [(300, [1] * 6, None), (None, [1] * 6, 1)]
    found = hard_negatives(vectors(spark, rows + unused + rows[:20]), F.col("vec_id") % 10 == 0).collect()
    want = negatives_by_hand(rows)
    assert len(found) == len(want) > 100 and {tuple(r) for r in found} == want


@pytest.mark.parametrize("rows", [[], [(10, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)], [(10, None, 1)]])
def test_hard_negatives_of_too_few_rows(spark, rows):
    assert hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0).count() == 0


def near_by_hand(rows, least):
    """Links and the smallest linked id of every vector."""
    size = max(len(v) for _, v in rows)
    units = np.array([[*v, *[0.0] * (size - len(v))] for _, v in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= least
    ids = np.array([i for i, _ in rows])
    group = ids.copy()
    for _ in rows:
        group = np.array([group[c].min() for c in close])
    return {i: (n - 1, g) for i, n, g in zip(ids.tolist(), close.sum(axis=1).tolist(), group.tolist())}


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 16))
    rows = [centres[i % 60] + draw.normal(scale=0.15, size=16) for i in range(500)]
    # A large group of copies, equal and nearly equal ones, a short vector and others of any length.
    rows += [centres[0] * (1 + i % 3) for i in range(40)] + [centres[0] + draw.normal(scale=0.02, size=16) for _ in range(300)]
    rows += [[1, 0, 0], [5], [1e-30] + [0] * 15, [1e30] * 16]
    rows = [(1000 - i, [float(x) for x in v]) for i, v in enumerate(rows)]
    unused = [(2000 + i, v, 1) for i, v in enumerate([*UNUSABLE, [0.0] * 16])]
    found = {r.vec_id: r for r in near_vectors(vectors(spark, [(i, v, 1) for i, v in rows] + unused)).collect()}
    want = near_by_hand(rows, 0.9)
    assert len(found) == len(rows) + len(unused)
    assert all(found[i].n_links == 0 and found[i].kept and found[i].component_id == i for i, *_ in unused)
    links = sum(n for n, _ in want.values())
    assert 0.98 * links <= sum(found[i].n_links for i in want) <= links
    assert all(found[i].n_links <= n for i, (n, _) in want.items())
    assert sum(found[i].component_id == g for i, (_, g) in want.items()) > 0.98 * len(want)
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())


@pytest.mark.parametrize("rows", [[], [(None, [1.0], 1)], [(3, [1.0], 1)], [(3, None, 1), (4, [2.0], None), (5, [4.0], 1)]])
def test_near_vectors_of_few_rows(spark, rows):
    found = near_vectors(vectors(spark, rows)).collect()
    assert len(found) == len(rows) and all(r.kept for r in found if r.vec_id != 5)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_by_hand(docs, items, k):
    terms = lambda text: [t.translate({i: i + 32 for i in range(65, 91)}) for t in TERM.findall(text or "")]
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text) and i is not None]
    total, n_docs = sum(sum(c.values()) for _, c in counted), len(counted)
    having = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("limits", [{}, {"MOST_TERMS": 5, "MOST_COLUMNS": 4, "DOCUMENTS": 50, "BLOCK": 4}])
def test_search_matches_plain_python(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    draw = random.Random(7)
    known = ["the", "Über", "ÜBER", "straße", "x1", "a", "B", "Δ", "naïve", *[f"w{i}" for i in range(40)]]
    text = lambda n: "".join(draw.choice(known[: draw.randint(1, len(known))]) + draw.choice([" ", "-", "_", "\n", "\t@"]) for _ in range(n))
    docs = [text(draw.choice([1, 5, 30])) for _ in range(200)] + [None, "", " .,", "the " * 50_000, "\0the\x7f"] + ["the same x1 text"] * 60
    docs = [*enumerate(docs), (None, "x1 Δ"), (3, "x1 x1")]
    items = [(i, text(12)) for i in range(6)] + [(6, None), (7, "?"), (8, "unknown"), (9, "x1 X1 x1"), (9, "Δ"), (None, "straße")]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, item long, score long")
    found = search_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_by_hand(docs, items, 7)
    assert search_documents(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search_documents(table, spark.createDataFrame([], "item_id long, text string")).count() == 0
