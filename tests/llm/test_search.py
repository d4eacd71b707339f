"""Ranked search against scoring every document for every query. All texts are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from spinlog.llm import search

DOCS = "doc_id long, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, k):
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, length = len(held), sum(len(t) for _, t in held)
    df = {}
    for _, own in held:
        for t in set(own):
            df[t] = df.get(t, 0) + 1
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc_id, own in held:
            m = 100 - 50 + 50 * len(own) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t in asked & set(own))
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(map(str, out))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    vocabulary = [f"{w}{i}" for i in range(40) for w in ("elm", "Öl", "ash")]
    weight = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, rnd.choice([" ", "-", "\n"]).join(rnd.choices(vocabulary, weight, k=rnd.choice([3, 20, 60])))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, " .. "), (None, docs[5][1]), (7, docs[7][1]), (1003, docs[7][1]), (1004, docs[8][1] * 300)]
    items = [(i, " ".join(rnd.choices(vocabulary, k=12))) for i in range(12)]
    return docs, items + [(3, "ELM1 öl1"), (None, "ash2"), (20, None), (21, ""), (22, "unheard of"), (23, docs[7][1])]


@pytest.mark.parametrize("segment, per_pass", [(search.SEGMENT, search.TERMS_A_PASS), (500, 60)])
def test_ranking_matches_scoring_everything(spark, monkeypatch, rows, segment, per_pass):
    monkeypatch.setattr(search, "SEGMENT", segment)
    monkeypatch.setattr(search, "TERMS_A_PASS", per_pass)
    docs, items = rows
    got = search.ranked(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id int, text string"), k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(str(tuple(r)) for r in got.collect()) == expected(docs, items, 10)


def test_search_stops_early():
    """One document stands out, so the rest of the lists is never read."""
    n = 10_000
    impacts = np.concatenate([[1000, 1000], np.arange(2 * (n - 1)) % 7 + 1])
    segment = search.Segment.of(np.arange(n), np.full(n, 2), np.tile([0, 1], n), impacts, 2)
    scored = []
    segment_scores = segment.scores
    segment.scores = lambda docs, weights: scored.append(len(docs)) or segment_scores(docs, weights)
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    scores, ids = search.search(segment, np.array([0, 1]), np.array([3, 5]), none, k=1)
    assert (scores.tolist(), ids.tolist()) == ([8000], [0])
    assert sum(scored) <= 2 * search.FIRST_READ


def test_empty_tables(spark, rows):
    docs, items = spark.createDataFrame(rows[0][:5], DOCS), spark.createDataFrame(rows[1], "item_id int, text string")
    assert search.ranked(docs.limit(0), items).count() == 0
    assert search.ranked(docs, items.limit(0)).count() == 0
    odd = docs.selectExpr("*", "1 as terms", "2 as query", "3 as score")
    assert search.ranked(odd, items).count() == search.ranked(docs, items).count() > 0
