"""Ranked search against a comparison of every document with every query."""

import math
import re
from collections import Counter

import numpy as np

from orderlens.llm import search

find_terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall


def terms(text):
    return find_terms(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, top):
    """Scores of all documents by the formula itself."""
    held = [Counter(terms(text)) for _, text in docs]
    sizes = [sum(h.values()) for h in held]
    count, total, holders = sum(map(bool, sizes)), sum(sizes), Counter(t for h in held for t in h)
    found = []
    for item, text in queries:
        scores = []
        for (doc_id, _), own, size in zip(docs, held, sizes):
            m = 50 + 50 * size * count // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in set(terms(text)) if t in own)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item, rank, entry[3], -entry[0]) for rank, entry in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


def check(spark, docs, queries, top=5):
    given = spark.createDataFrame([(d, t, 1.0, "x") for d, t in docs], "doc_id long, text string, score double, rank string")
    asked = spark.createDataFrame([(i, t, 2) for i, t in queries], "item_id long, text string, number int")
    got = search.rank_documents(spark, given, asked, top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(docs, queries, top)


def test_scores_and_ranks(spark):
    rng = np.random.default_rng(1)
    words = ["Été", "x1", "no", "don", "t", "日本", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 40)))) for i in range(300)]
    docs += [(i, "same text, SAME text; don't") for i in range(300, 320)]
    check(spark, docs, [(1, "w1 w2 w3 w3"), (2, "don't été 日本!"), (3, "same text"), (4, "unknown")])


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " .,- "), (None, "a b"), (4, "a b"), (4, "A b"), (5, "b " * 30_000 + "c")]
    check(spark, docs, [(1, "a"), (1, "c b"), (None, "b"), (2, None), (3, "")])


def test_empty_tables(spark):
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a")], [])


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", 3)
    check(spark, [(i, f"a{i % 3} b{i % 5} c d") for i in range(20)], [(i, f"a{i} b{i} d") for i in range(4)])


def test_bounds_hold():
    rows = np.random.default_rng(2).integers(0, 1000, (200, 30)).astype(np.float32)
    queries = np.abs(np.random.default_rng(3).standard_normal((5, 30)))
    tree = search.BallTree(rows, np.ones(30, dtype=np.float32), leaf_rows=8)
    bounds = tree.bounds(queries)
    for node, (start, end) in enumerate(tree.span):
        assert (bounds[:, node] >= (queries @ rows[tree.order[start:end]].T).max(axis=1)).all()
    assert sorted(tree.order) == list(range(200))
