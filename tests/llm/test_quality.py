"""The quality classifier on held-out documents and odd rows; its score against a sum over all pairs of features."""

import os

import numpy as np
import pyarrow as pa
import pytest

from spinlog.llm import quality

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    got = quality.score_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    right = {q: np.mean([r.predicted == q for r in got if r.quality == q]) for q in (0, 1)}
    assert right[0] >= 0.8 and right[1] >= 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_score_is_the_sum_over_all_pairs():
    rnd = np.random.default_rng(2)
    size = quality.BUCKETS + quality.MEASURES * quality.RANGES
    model = quality.Model(np.sort(rnd.random((quality.MEASURES, quality.RANGES - 1)), axis=1), 0.3,
                          rnd.normal(size=size), rnd.normal(size=(size, quality.RANK)) / 4)
    texts = pa.array(["One two two THREE!!", "", None, "ä 17 | x", "last"])
    stated = pa.array([19, 0, None, 3, 4])
    got, at = model.score(texts, stated), 0
    for f in quality.features(texts, stated):
        for i in range(len(f.measures)):
            x = np.zeros(size)
            own = slice(f.bounds[i], f.bounds[i + 1])
            x[f.bucket[own]] = f.share[own]
            x[model.ranges(f.measures[i : i + 1])[0]] = 1 / np.sqrt(quality.MEASURES)
            pairs = sum(x[a] * x[b] * model.vectors[a] @ model.vectors[b]
                        for a in np.flatnonzero(x) for b in np.flatnonzero(x) if a < b)
            assert got[at] == pytest.approx(1 / (1 + np.exp(-(0.3 + x @ model.weights + pairs))))
            at += 1
    assert at == 5


def test_odd_rows(spark):
    texts = [None, "", " \n", "Fine words here.", "Fine words here.", "X " * 100_000]
    docs = spark.createDataFrame([(i % 5, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(5)] + [(0, None, 1), (None, 1, 0), (0, 1, 0)], LABELS)
    extra = docs.selectExpr("*", "1 as quality", "2 as score", "3 as bucket")
    got = quality.score(extra, quality.fit(extra, labels)).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)


def test_without_both_classes_all_score_alike(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", "s", 6) for i in range(9)], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert {r.score for r in quality.score(docs, quality.fit(docs, none)).collect()} == {0.5}
    good = spark.createDataFrame([(i, 1, 0) for i in range(9)], LABELS)
    assert len({r.score for r in quality.score(docs, quality.fit(docs, good)).collect()}) == 1
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), good)).count() == 0
