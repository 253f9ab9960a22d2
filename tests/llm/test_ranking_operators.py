"""Hard negatives and ranked search against brute force.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velora.llm import hard_negatives, ranked_search
from velora.llm.hard_negatives import inner_products, mine_hard_negatives
from velora.llm.ranked_search import search_documents

VECTORS = "vec_id long, embedding array<float>, label int, score string, anchor_id int"


def negatives_by_brute_force(rows, is_anchor, most=5, percent=80):
    """``rows``: (vec_id, vector, label) of usable rows."""
    steps = {i: [math.floor(256 * float(x)) for x in v] for i, v, _ in rows}
    found = set()
    for anchor, _, label in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(steps[anchor], steps[i])), i, l) for i, _, l in rows if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:most]:
            fits = [(n, i) for n, i, l in scored if l != label and percent * -s <= 100 * -n <= 100 * -s][:most]
            found |= {(anchor, positive, k + 1, i, -s, -n) for k, (n, i) in enumerate(fits)}
    return found


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    rows = []
    for k in range(400):
        vector = np.full(6, 0.25) if k % 3 == 0 else draw.normal(0.2, 0.4, 6)  # a third are equal
        rows.append((k, [float(np.float32(x)) for x in vector], int(draw.integers(0, 4))))
    return rows


def test_hard_negatives_match_brute_force(spark, vectors, monkeypatch):
    odd = [
        (None, [1.0] * 6, 1), (1000, None, 1), (1010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1),
        (1020, [float("nan")] * 6, 2), (1030, [float("inf")] * 6, 2), (1040, [1.0] * 6, None),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in vectors + odd], VECTORS).repartition(5)
    want = negatives_by_brute_force(vectors, lambda i: i % 10 == 0)
    assert {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == want
    monkeypatch.setattr(hard_negatives, "ANCHOR_COMPONENTS", 100)  # several slices of anchors
    monkeypatch.setattr(hard_negatives, "BLOCK_SCORES", 300)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_of_few_rows(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0, 1.0, 9.0], 1), (2, [1.0], 2), (3, [], 2), (4, [0.9, 1.0], 2), (5, [2.0, 2.0], 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)
    got = mine_hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 4, 2 * 256**2, 256 * 230 + 256**2)]
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    large = np.array([[2.0**40, 1.0]])
    assert inner_products(large, large).tolist() == [[2**63 - 1]]
    assert inner_products(np.array([[2.0**31, 1.0]]), np.array([[2.0**31, 1.0]])).tolist() == [[2**62 + 1]]


def ranking_by_brute_force(docs, items, most):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    counted = {i: terms(t) for i, t in docs}
    n, total = sum(bool(c) for c in counted.values()), sum(sum(c.values()) for c in counted.values())
    df = Counter(t for c in counted.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counted.items():
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        found |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most])}
    return found


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(200)] + ["Été", "été", "漢字", "a_b", "C3PO"]
    weights = [1 / (k + 1) for k in range(len(words))]

    def text(n):
        return pick.choice([" ", "-", "\n"]).join(pick.choices(words, weights, k=n))

    docs = [(k, text(pick.choice([1, 5, 40, 300]))) for k in range(500)]
    docs += [(600 + k, docs[0][1]) for k in range(40)]  # ties
    docs += [(700, None), (701, ""), (702, "--- !"), (703, "w1 " * 20_000)]
    items = [(k, text(12).upper()) for k in range(90)] + [(200, None), (201, "?"), (202, "unknown"), (203, docs[0][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(4)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    want = ranking_by_brute_force(docs, items, 7)
    assert {tuple(r) for r in search_documents(table, queries, 7).collect()} == want
    monkeypatch.setattr(ranked_search, "SLICE_CHARS", 1000)  # several slices of items
    monkeypatch.setattr(ranked_search, "BLOCK_VALUES", 2000)
    got = search_documents(table, queries, 7).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert search_documents(table, queries.limit(0)).count() == 0
    assert search_documents(table.limit(0), queries).count() == 0
    nameless = spark.createDataFrame([(None, "w1 w2"), (1, "w1")], "doc_id long, text string")
    assert {r.doc_id for r in search_documents(nameless, queries).collect()} == {1}
