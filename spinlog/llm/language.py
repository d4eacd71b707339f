"""Language of a text, by a string kernel.

Two texts are alike by the share of character n-grams (up to four bytes) that
both contain. Kernel ridge regression, one language against the rest, learns from
a sample through a few landmark texts (Nyström's method). The landmarks and the
regression fold into one matrix, so a block of texts is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spinlog.llm import corpus
from spinlog.llm.word_hashes import PUNCTUATION, _buffers

#: Texts learnt from, and landmark texts among them, for each language.
SAMPLE, LANDMARKS = 300, 32
#: Bits that n-grams are hashed to, and the longest n-gram in bytes.
BITS, LONGEST = 14, 4
RIDGE = 1e-3
UNDETERMINED = "und"

#: Letters in lower case; everything else that is ASCII reads as a space.
_FOLD = np.where(PUNCTUATION | np.isin(np.arange(256), range(48, 58)), 32, np.arange(256))
_FOLD = np.where((_FOLD >= 65) & (_FOLD < 91), _FOLD + 32, _FOLD).astype(np.uint32)
_TEXTS = 64


def grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows that mark which n-grams a text contains, with each block's first row."""
    data, at = _buffers(texts)
    for lo in range(0, len(texts), _TEXTS):
        hi = min(len(texts), lo + _TEXTS)
        seen = np.zeros((hi - lo, 1 << BITS), bool)
        for row in range(lo, hi):
            text = _FOLD[data[at[row] : at[row + 1]]]
            code = np.zeros(len(text), np.uint32)
            for n in range(1, LONGEST + 1):
                if len(text) < n:
                    break
                code = (code[: len(text) - n + 1] << np.uint32(8)) | text[n - 1 :]
                seen[row - lo, (code * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - BITS)] = True
        yield lo, seen


def normed(seen: np.ndarray) -> np.ndarray:
    """Rows scaled so that products of rows are kernel values, 1 for a text with itself."""
    x = seen.astype(np.float32)
    return x / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class Model:
    languages: list[str]
    matrix: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        for lo, seen in grams(texts):
            out[lo : lo + len(seen)] = normed(seen) @ self.matrix
        return out


def ridge(x: np.ndarray, languages: np.ndarray, landmarks: np.ndarray) -> Model:
    """Fits on rows ``x``; ``landmarks`` are the indexes of the landmark rows."""
    names = sorted(set(languages))
    land = x[landmarks].astype(np.float64)
    values, vectors = np.linalg.eigh(land @ land.T)
    keep = values > 1e-6
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = x @ land.T @ root
    targets = np.where(np.asarray(languages)[:, None] == np.array(names), 1.0, 0.0)
    weight = 1 / np.maximum(targets.sum(axis=0), 1)[targets.argmax(axis=1)][:, None]
    beta = np.linalg.solve(features.T @ (features * weight) + RIDGE * np.eye(features.shape[1]),
                           features.T @ (targets * weight))
    return Model(names, (land.T @ root @ beta).astype(np.float32))


def fit(docs: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> Model:
    """Learns from about ``sample`` documents of each language outside the held-out fold.

    Rows without text or language are not learnt from. The sample is chosen by a
    hash of the id. Without any labelled row the model knows no language.
    """
    known = docs.select("doc_id", "text", "lang").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & ~corpus.held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, sample / n)).otherwise(share)

    def pack(batches):
        for batch in batches:
            rows = [np.packbits(row) for _, seen in grams(batch.column("text")) for row in seen]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "seen"])

    chosen = known.where(corpus.sampled(F.coalesce("doc_id", F.lit(0)), share))
    rows = chosen.select("text", "lang").mapInArrow(pack, "lang string, seen binary").toPandas()
    if rows.empty:
        return Model([UNDETERMINED], np.zeros((1 << BITS, 1), np.float32))
    rows = rows.sort_values(["lang", "seen"], ignore_index=True)
    x = normed(np.unpackbits(np.frombuffer(b"".join(rows.seen), np.uint8)).reshape(len(rows), -1).astype(bool))
    place = rows.groupby("lang").cumcount()
    step = np.maximum(1, rows.groupby("lang")["lang"].transform("size") // landmarks)
    return ridge(x, rows["lang"].to_numpy(), np.flatnonzero((place % step == 0) & (place // step < landmarks)))


def identified(model: Model, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for a text column; ``und`` for texts without a letter."""
    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array) -> pa.Array:
        f = model.scores(texts)
        first = f.argmax(axis=1)
        ranked = np.sort(np.concatenate([f, np.zeros((len(f), 1), np.float32)], axis=1), axis=1)
        margin = np.clip((1 + ranked[:, -1] - ranked[:, -2]) / 2, 0, 1).astype(float)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[first], pa.string()), pa.array(margin)], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text)).otherwise(unknown)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row."""
    return (docs.select("doc_id", corpus.held_out(F.col("doc_id")).alias("held_out"),
                        identified(model, F.col("text")).alias("_best"))
            .select("doc_id", "held_out", F.col("_best.lang").alias("lang_pred"), "_best.score"))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, judged by its text alone."""
    docs = corpus.read(spark, data_dir, "documents")
    return identify(docs, fit(docs))
