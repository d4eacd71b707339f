"""Text quality by a factorisation machine over words, structure and metadata.

A text is known by the share of each hashed word, by measures of its structure, such as
the share of capitals or of words that repeat the one before, and by the length that its
row states. Each measure falls into one of a few ranges learnt from the sample. Every
feature has a weight and a short vector; two features that occur together add the
product of their vectors, so capitals can count differently in a list than in prose. The
sum over all pairs is half of the squared sum less the sum of squares, which takes
time in proportion to the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spinlog.llm import corpus
from spinlog.llm.word_hashes import PUNCTUATION, words

#: The model is learnt from about this many labelled documents of each class.
SAMPLE_PER_CLASS = 3_000
#: Hashed words, length of a feature's vector, and ranges of each measure.
BUCKETS, RANK, RANGES = 4_096, 8, 12
#: Passes over the sample, its step, and how strongly weights are drawn to zero.
EPOCHS, STEP, RIDGE = 60, 0.02, 1e-3
#: Score from which a text counts as good.
CUTOFF = 0.5
#: Rows are dealt to this many folds by the CRC-32 of their id; one fold is never learnt from.
FOLDS, HELD_OUT = 3, 1

#: Bytes whose share of a text is measured: capitals, small letters, digits, spaces, line breaks, marks of
#: ordinary prose, exclamation and question marks, and other signs. Bytes above 127 are parts of other letters.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:'\"()-", b"!?",
         b"#$%&*+/<=>@[\\]^_`{|}~"]
#: Besides the kinds: bytes and words (as logarithms), bytes a word, words a line, distinct words, words that repeat the
#: one before, the most frequent word, and the stated length beside the true one.
MEASURES = len(KINDS) + 8


def held_out(doc_id: Column) -> Column:
    """True for the fold kept back for testing; a null id counts as empty text."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "UTF-8")) % FOLDS == HELD_OUT


@dataclass
class Features:
    """Word buckets of some texts and their shares, one text after another, and each text's measures.

    Those of the text ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``.
    """

    bucket: np.ndarray
    share: np.ndarray
    bounds: np.ndarray
    measures: np.ndarray


def _kinds(texts: pa.Array) -> np.ndarray:
    """How many bytes of each kind every text has."""
    kind = np.full(256, len(KINDS), np.uint8)
    for i, members in enumerate(KINDS):
        kind[list(members)] = i
    out = np.zeros((len(texts), len(KINDS) + 1))
    for i, text in enumerate(texts):
        data = text.as_buffer()
        if data is not None and data.size:
            out[i] = np.bincount(kind[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 1)
    return out


def features(texts: pa.Array, stated: pa.Array) -> Iterator[Features]:
    """Features of blocks of texts with their stated lengths. A null text counts as empty."""
    texts = pc.fill_null(texts, "")
    stated = pc.fill_null(stated, -1).to_numpy(zero_copy_only=False).astype(float)
    for block in words(texts, PUNCTUATION):
        n_texts = block.last - block.first
        n = np.diff(block.bounds)
        text = np.repeat(np.arange(n_texts), n)
        key, count = np.unique(text * BUCKETS + (block.hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
        bounds = np.searchsorted(key, np.arange(n_texts + 1) * BUCKETS)
        same = np.zeros(len(text), bool)
        same[1:] = (block.hashes[1:] == block.hashes[:-1]) & (text[1:] == text[:-1])
        most = np.zeros(n_texts)
        np.maximum.at(most, key // BUCKETS, count)

        kinds = _kinds(texts.slice(block.first, n_texts))
        size, some = kinds.sum(axis=1), np.maximum(n, 1)
        chars = pc.utf8_length(texts.slice(block.first, n_texts)).to_numpy(zero_copy_only=False)
        measures = np.column_stack([
            kinds[:, :-1] / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(n), size / some,
            n / (kinds[:, 4] + 1), np.diff(bounds) / some, np.bincount(text[same], minlength=n_texts) / some, most / some,
            stated[block.first : block.last] - chars])
        length = np.sqrt(np.maximum(np.add.reduceat(np.append(count, 0) ** 2.0, np.minimum(bounds[:-1], len(count))), 1))
        yield Features(key % BUCKETS, count / length[key // BUCKETS], bounds, measures)


@dataclass
class Model:
    """The ranges' borders for each measure, and the machine's bias, weights and vectors."""

    borders: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def ranges(self, measures: np.ndarray) -> np.ndarray:
        """The feature that stands for the range of each measure; they follow the word buckets."""
        return np.column_stack([BUCKETS + i * RANGES + np.searchsorted(b, m, side="right")
                                for i, (b, m) in enumerate(zip(self.borders, measures.T))])

    def score(self, texts: pa.Array, stated: pa.Array) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        both, out = np.column_stack([self.weights, self.vectors]), []
        for f in features(texts, stated):
            # One row for each word bucket: its weight and vector, times its share. A last row serves empty texts.
            terms = np.vstack([both[f.bucket] * f.share[:, None], np.zeros(RANK + 1)])
            filled = np.diff(f.bounds)[:, None] > 0
            at = f.bounds[:-1]
            total = np.add.reduceat(terms, at) * filled
            squares = np.add.reduceat(np.square(terms[:, 1:]).sum(axis=1), at) * filled[:, 0]
            ranges = both[self.ranges(f.measures)] / np.sqrt(MEASURES)
            total += ranges.sum(axis=1)
            squares += np.square(ranges[:, :, 1:]).sum(axis=(1, 2))
            out.append(self.bias + total[:, 0] + (np.square(total[:, 1:]).sum(axis=1) - squares) / 2)
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *out]), -30, 30)))


def train(x: np.ndarray, good: np.ndarray, weight: np.ndarray, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors that fit the rows of ``x``, by gradient steps with momentum (Adam)."""
    rnd = np.random.default_rng(seed)
    params = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
              rnd.normal(0, 0.05, (x.shape[1], RANK)).astype(np.float32)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, batch = 0, 256
    for _ in range(EPOCHS):
        order = rnd.permutation(len(x))
        for lo in range(0, len(x), batch):
            rows = order[lo : lo + batch]
            xb, step = x[rows], step + 1
            bias, w, v = params
            inner, xb2 = xb @ v, np.square(xb)
            z = bias + xb @ w + (np.square(inner).sum(axis=1) - (xb2 @ np.square(v)).sum(axis=1)) / 2
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - good[rows]) / len(rows)
            gradients = [error.sum(keepdims=True), error @ xb + RIDGE * w,
                         xb.T @ (error[:, None] * inner) - (error @ xb2)[:, None] * v + RIDGE * v]
            for p, g, m, s in zip(params, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (np.square(g) - s)
                p -= STEP * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return float(params[0][0]), params[1], params[2]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> Model:
    """Learns from labelled documents outside the held-out fold.

    About ``sample`` documents of each class are used, chosen by a hash of their id, and
    weighted to stand for all of their class; copies of a text count once. A document
    with several labels is good if all say so; null labels are ignored. Without both
    classes every text scores the same: the share of good labels, or 0.5 without any.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col("quality") == value, min(1.0, sample / n)).otherwise(share)
    chosen = known.where(corpus.sampled(F.col("doc_id"), share))

    def measure(batches):
        for batch in batches:
            good, at = batch.column("quality"), 0
            for f in features(batch.column("text"), batch.column("n_chars")):
                n = len(f.measures)
                yield pa.RecordBatch.from_arrays([
                    good.slice(at, n), pa.ListArray.from_arrays(pa.array(f.bounds, pa.int32()), pa.array(f.bucket, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(f.bounds, pa.int32()), pa.array(f.share, pa.float32())),
                    pa.array(list(f.measures), pa.list_(pa.float64()))], ["quality", "bucket", "share", "measures"])
                at += n

    # At most BUCKETS numbers for each of the sample's rows.
    rows = (docs.select("doc_id", "text", F.col("n_chars").cast("long").alias("n_chars"))
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).select("quality", "text", "n_chars")
            .mapInArrow(measure, "quality int, bucket array<int>, share array<float>, measures array<double>").toArrow())
    good = rows.column("quality").to_numpy().astype(np.float32)
    n_good = float(good.sum())
    if not 0 < n_good < len(good):
        prior = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
        flat = np.zeros(BUCKETS + MEASURES * RANGES, np.float32)
        return Model(np.zeros((MEASURES, RANGES - 1)), float(np.log(prior / (1 - prior))), flat, np.zeros((len(flat), RANK), np.float32))
    measures = np.array(rows.column("measures").to_pylist())
    borders = np.quantile(measures, np.arange(1, RANGES) / RANGES, axis=0).T
    model = Model(borders, 0.0, np.empty(0), np.empty(0))
    x = np.zeros((len(good), BUCKETS + MEASURES * RANGES), np.float32)
    n_buckets = pc.list_value_length(rows.column("bucket")).to_numpy()
    x[np.repeat(np.arange(len(x)), n_buckets), pc.list_flatten(rows.column("bucket")).to_numpy()] = pc.list_flatten(rows.column("share")).to_numpy()
    x[np.arange(len(x))[:, None], model.ranges(measures)] = 1 / np.sqrt(MEASURES)
    total = sum(sizes.values())
    of_good = sum(n for value, n in sizes.items() if value) / total
    weight = np.where(good > 0, of_good / n_good, (1 - of_good) / (len(good) - n_good)).astype(np.float32) * len(good)
    model.bias, model.weights, model.vectors = train(x, good, weight)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score and predicted for every row. A null text counts as empty."""
    good = F.arrow_udf(lambda text, stated: pa.array(model.score(text, stated)), "double")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       good("text", F.col("n_chars").cast("long")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = corpus.read(spark, data_dir, "documents")
    return score(docs, fit(docs, corpus.read(spark, data_dir, "labels")))
