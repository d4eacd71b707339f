"""Toxic passages: the highest-scoring runs of words, judged by extreme-value statistics.

A word's score is the logarithm of how much likelier it, or a stem it begins with, is
in toxic than in clean texts, shrunk by a Dirichlet prior. One scan over the running sum of a text's
scores finds every maximal run: no part of it scores more, and no longer run around
it does without holding a part that scores more. Under clean text the best such run of ``n`` words follows an extreme-value law with
``P(S >= s) = 1 - exp(-K n exp(-s))``, so long texts need higher scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from spinlog.llm import corpus
from spinlog.llm.word_hashes import PUNCTUATION, Words, words

#: The model is learnt from about this many labelled documents of each class.
SAMPLE_PER_CLASS = 15_000
#: The prior gives both classes this share of all counts of a word; from Z_MIN deviations on a word counts by itself.
PRIOR, Z_MIN = 0.01, 4.0
#: Score from which a document counts as toxic.
CUTOFF = 0.3

#: Lengths in bytes of the stems by which words are known besides their full form.
STEMS = (4, 5, 6, 7, 8, 9)

_EULER = 0.5772156649


def maximal_runs(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and sum of all maximal-scoring runs, from left to right, in linear time.

    These are the run with the highest sum, then those of the parts left and right of it.
    """
    at = np.flatnonzero(scores > 0)
    after = np.cumsum(scores)[at]
    # Start, end, running sum before and after, and the last earlier run that begins at a lower sum.
    runs: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(at.tolist(), (after - scores[at]).tolist(), after.tolist(), strict=True):
        end = start + 1
        while True:
            lower = len(runs) - 1
            while lower >= 0 and runs[lower][2] >= low:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][3] >= high:
                break
            start, _, low, _, _ = runs[lower]
            del runs[lower:]
        runs.append((start, end, low, high, lower))
    return [(start, end, high - low) for start, end, low, high, _ in runs]


@dataclass
class Model:
    """Word scores by hash, the score of all other words, ln K, and the calibration's two terms."""

    hashes: np.ndarray
    weights: np.ndarray
    other: float
    log_k: float = 0.0
    base: float = 0.0
    slope: float = 1.0

    def word_scores(self, forms: np.ndarray) -> np.ndarray:
        """Each word's highest score among its forms (one row for each kind of form)."""
        known = np.zeros(1 << 16, bool)
        known[self.hashes & np.uint64(0xFFFF)] = True
        out = np.full(forms.shape[1], -np.inf)
        for form in forms:
            maybe = np.flatnonzero(known[form & np.uint64(0xFFFF)])
            if len(maybe):
                at = np.minimum(np.searchsorted(self.hashes, form[maybe]), len(self.hashes) - 1)
                hit = self.hashes[at] == form[maybe]
                out[maybe[hit]] = np.maximum(out[maybe[hit]], self.weights[at[hit]])
        return np.where(np.isinf(out), self.other, out)

    def stretches(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each block of texts: its first text, the texts' bounds, and what ``scan`` finds."""
        for block in words(texts, PUNCTUATION, STEMS):
            yield block.first, block.bounds, *self.scan(block)

    def scan(self, block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All word scores, and begin, text and height of each stretch.

        In a stretch the running sum stands above its lowest value so far; its height
        is the most by which it does. Every maximal run lies within one stretch, and
        the best of them scores its height.
        """
        score = self.word_scores(np.concatenate([block.hashes[None], block.stems]))
        n = np.diff(block.bounds)
        # The sum starts each text below anything before, so no stretch spans two texts.
        head = np.zeros(len(score), bool)
        head[block.bounds[:-1][n > 0]] = True
        total = np.cumsum(score - head * (np.abs(score).sum() + 1))
        base = np.where(head, total - score, np.inf)
        height = total - np.minimum.accumulate(np.minimum(total, base))
        above = height > 1e-6
        begins = np.flatnonzero(above & (head | ~np.concatenate([[False], above[:-1]])[: len(above)]))
        text = np.searchsorted(block.bounds, begins, side="right") - 1
        return score, begins, text, np.maximum.reduceat(height, begins) if len(begins) else np.empty(0)

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float, float]]:
        """Text, first word, end, score and excess of every significant passage, in order.

        The excess is how far the score lies above what a clean text of that length shows.
        """
        for first, bounds, score, begins, text, best in self.stretches(texts):
            usual = self.log_k + np.log(np.maximum(np.diff(bounds), 1))[text]
            ends = np.append(begins[1:], len(score))
            # A stretch that isn't significant as a whole holds no significant run.
            for k in np.flatnonzero(best > usual).tolist():
                shift = int(begins[k] - bounds[text[k]])
                for start, end, value in maximal_runs(score[begins[k] : ends[k]]):
                    if value > usual[k]:
                        yield int(first + text[k]), shift + start, shift + end, value, float(value - usual[k])

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Sum of the excess of each text's significant passages."""
        out = np.zeros(len(texts))
        for text, *_, excess in self.passages(texts):
            out[text] += excess
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.base + self.slope * self.evidence(texts))))


def word_scores(train: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Log-odds of the words that tell toxic from clean texts, and of all others together."""
    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            seen = []
            for block in words(batch.column("text"), PUNCTUATION, STEMS):
                for i in range(block.last - block.first):
                    own = slice(block.bounds[i], block.bounds[i + 1])
                    seen.append((block.first + i, np.unique(np.append(block.stems[:, own], block.hashes[own]))))
            text = np.repeat([i for i, _ in seen], [len(h) for _, h in seen]).astype(int)
            word, at = np.unique(np.concatenate([np.empty(0, np.uint64), *(h for _, h in seen)]), return_inverse=True)
            bad = np.bincount(at, toxic[text], len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(word)) - bad)],
                ["word", "toxic", "clean"])

    counts = corpus.kept(train.mapInArrow(count, "word long, toxic long, clean long").groupBy("word")
                         .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not totals[0] or not totals[1]:
        return np.empty(0, np.uint64), np.empty(0), -0.01
    n_toxic, n_clean = map(float, totals)
    prior = PRIOR * (F.col("toxic") + F.col("clean")) + 0.5
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    more = PRIOR * (n_toxic + n_clean) + 1
    odds = F.log(a / (n_toxic + more - a)) - F.log(b / (n_clean + more - b))
    # Few words pass by chance, so this table does not grow with the corpus.
    rows = (counts.withColumn("odds", odds).where(F.abs("odds") / F.sqrt(1 / a + 1 / b) >= Z_MIN)
            .toPandas().sort_values("word"))
    rest = np.log((n_toxic - rows.toxic.sum() + 1) / n_toxic) - np.log((n_clean - rows.clean.sum() + 1) / n_clean)
    hashes = rows.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows.odds.to_numpy(float)[order], min(float(rest), -0.01)


def calibrate(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton's method with a slight ridge."""
    x, beta = np.stack([np.ones(len(evidence)), evidence], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - 1e-3 * beta
        beta = beta + np.linalg.solve((x.T * (weight * (p * (1 - p) + 1e-9))) @ x + 1e-3 * np.eye(2), gradient)
    return float(beta[0]), max(0.0, float(beta[1]))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> Model:
    """Learns from labelled documents outside the held-out fold.

    About ``sample`` documents of each class are used, chosen by a hash of their id,
    and copies of a text count once. A document with several labels is toxic if one
    says so; null labels are ignored. Without both classes every text scores the share of
    toxic labels, smoothed so that it is 0.1, and no text toxic, if there are none.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~corpus.held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col("toxic") == value, min(1.0, sample / n)).otherwise(share)
    chosen = known.where(corpus.sampled(F.col("doc_id"), share))
    train = corpus.kept(docs.select("doc_id", "text").where("text is not null")
                        .join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates(["text"]))
    model = Model(*word_scores(train))

    def measure(batches):
        for batch in batches:
            texts = batch.column("text")
            top = np.zeros(len(texts))
            size = np.ones(len(texts))
            for first, bounds, _, _, text, best in model.stretches(texts):
                np.maximum.at(top, first + text, best)
                size[first : first + len(bounds) - 1] = np.maximum(np.diff(bounds), 1)
            yield pa.RecordBatch.from_arrays([pa.array(top - np.log(size))], ["excess"])

    clean = train.where("toxic = 0").select("text").mapInArrow(measure, "excess double").agg(F.avg("excess")).first()[0]
    model.log_k = (clean or 0.0) - _EULER
    evidence = F.arrow_udf(lambda t: pa.array(model.evidence(t)), "double")
    rows = train.select("toxic", evidence("text").alias("x")).toPandas()
    if rows.toxic.nunique() > 1:
        weight = rows.toxic.map(lambda v: sizes[v] / max(1, (rows.toxic == v).sum())) if len(rows) < 1000 else \
            rows.toxic.map({v: n / max(1, int((rows.toxic == v).sum())) for v, n in sizes.items()})
        model.base, model.slope = calibrate(rows.x.to_numpy(), rows.toxic.to_numpy(float), weight.to_numpy(float))
    else:
        toxic = len(rows) if rows.toxic.eq(1).any() else 0
        model.base, model.slope = float(np.log((toxic + 0.1) / (len(rows) - toxic + 0.9))), 0.0
    return model


def find_passages(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, start_word, end_word (exclusive), score and excess of every significant toxic passage.

    Null and empty texts have none; repeated rows are reported as often as they occur.
    """
    names = ["start_word", "end_word", "score", "excess"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*model.passages(batch.column("text")), strict=True)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found[0], pa.int64())), *map(pa.array, found[1:], types)], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, start_word long, end_word long, score double, excess double")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score and predicted for every row. A null text counts as empty."""
    toxic = F.arrow_udf(lambda t: pa.array(model.score(t)), "double")
    return docs.select("doc_id", corpus.held_out(F.col("doc_id")).alias("held_out"), toxic("text").alias("score")
                       ).withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = corpus.read(spark, data_dir, "documents")
    return score(docs, fit(docs, corpus.read(spark, data_dir, "labels")))
