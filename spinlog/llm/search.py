"""Ranked lexical search by the Best Position Algorithm.

Every document is reduced to the terms that some query asks for. Its impact on a term
grows with the term's occurrences and falls with the document's length; a term's weight
grows with its rarity. A task holds an impact list for each term, highest impact first,
for a segment of documents. For a query it reads the lists from the top and scores each
document it meets in full. Since a document met in one list is known in all of them,
each list has a best position: all documents before it have been seen. No unseen
document can score more than the weighted impacts at the best positions, so a search
stops as soon as their sum falls below the score of the last document on the result
list, which a task carries on from segment to segment.

All scores are whole numbers, so the result doesn't depend on how rows are dealt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from spinlog.llm import corpus
from spinlog.llm.word_hashes import PUNCTUATION, words
from spinlog.operators.topk import top_k

#: Documents returned for each query.
HITS = 50
#: Distinct terms of the queries that are searched together; more queries take more passes over the documents.
TERMS_A_PASS = 1_000_000
#: Postings of a segment; a task holds about 50 bytes for each.
SEGMENT = 2_000_000
#: Entries first read from each list.
FIRST_READ = 16

_NO_ID = np.iinfo(np.int64).min


def query_terms(queries: DataFrame, key: str = "item_id") -> DataFrame:
    """``key`` and the hash of each distinct term of its texts. A null text has no terms."""
    def hashed(batches):
        for batch in batches:
            keys = batch.column(0)
            for block in words(batch.column(1), PUNCTUATION):
                at = np.repeat(np.arange(block.first, block.last), np.diff(block.bounds))
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(at)), pa.array(block.hashes.view(np.int64))], [key, "term"])

    kind = queries.schema[key].dataType.simpleString()
    return queries.select(key, "text").mapInArrow(hashed, f"`{key}` {kind}, term long").distinct()


def postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """doc_id, n_terms and, for the ``known`` hashes (sorted) that it holds, their places there and occurrences."""
    maybe = np.zeros(1 << 16, bool)
    maybe[known & np.uint64(0xFFFF)] = True

    def count(batches):
        for batch in batches:
            for block in words(batch.column("text"), PUNCTUATION):
                n = np.diff(block.bounds)
                at = np.flatnonzero(maybe[block.hashes & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(known, block.hashes[at]), len(known) - 1)
                hit = known[place] == block.hashes[at]
                doc = np.repeat(np.arange(len(n)), n)[at[hit]]
                found, times = np.unique(doc * len(known) + place[hit], return_counts=True)
                bounds = pa.array(np.searchsorted(found, np.arange(len(n) + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, len(n)), pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(bounds, pa.array(found % len(known), pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))], ["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<int>")


def document_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""
    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "docs"])

    rows = index.select("terms").mapInArrow(count, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    out = np.zeros(n_terms, np.int64)
    out[rows.column("term").to_numpy()] = rows.column("docs").to_numpy()
    return out


@dataclass
class Segment:
    """Documents with their impacts, by document and by term.

    Those of document ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]`` of ``terms``
    and ``impacts``. The list of a term lies in the same way in ``listed`` (documents)
    and ``list_impacts``, highest impact first.
    """

    doc_ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    list_bounds: np.ndarray
    listed: np.ndarray
    list_impacts: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int) -> Segment:
        doc = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((-impacts, terms))
        return cls(doc_ids, np.concatenate([[0], np.cumsum(sizes)]), terms, impacts,
                   np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))]), doc[order], impacts[order])

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of some documents, each by a direct look at all its impacts."""
        begin, size = self.bounds[docs], self.bounds[docs + 1] - self.bounds[docs]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(begin - ends + size, size)
        return np.add.reduceat(weights[self.terms[at]] * self.impacts[at], ends - size)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids; among equal scores the lower id comes first."""
    if len(scores) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[keep], ids[keep]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(segment: Segment, terms: np.ndarray, weights: np.ndarray, found: tuple[np.ndarray, np.ndarray],
           k: int = HITS) -> tuple[np.ndarray, np.ndarray]:
    """Adds a segment's documents to the ``k`` best (scores, ids) ``found`` before, for a query of some ``terms``.

    ``weights`` holds the query's weight of every term, and 0 for terms that it doesn't ask for.
    """
    spans = [(segment.list_bounds[t], segment.list_bounds[t + 1]) for t in terms]
    lists = [(segment.listed[a:b], segment.list_impacts[a:b], weights[t]) for t, (a, b) in zip(terms, spans) if a < b]
    position, seen, read = [0] * len(lists), np.zeros(len(segment.doc_ids), bool), FIRST_READ
    while True:
        most = sum(int(w * impacts[p]) for (_, impacts, w), p in zip(lists, position) if p < len(impacts))
        # An equal score could still win by a lower id.
        if most == 0 or (len(found[0]) == k and most < found[0][-1]):
            return found
        met = np.unique(np.concatenate([docs[p : p + read] for (docs, _, _), p in zip(lists, position)]))
        met = met[~seen[met]]
        seen[met] = True
        scores = segment.scores(met, weights)
        some = scores > 0
        found = best(np.concatenate([found[0], scores[some]]), np.concatenate([found[1], segment.doc_ids[met[some]]]), k)
        for i, (docs, _, _) in enumerate(lists):
            unseen = ~seen[docs[position[i] :]]
            position[i] += int(np.argmax(unseen)) if unseen.any() else len(unseen)
        read *= 4


@dataclass
class Queries:
    """Queries searched in one pass: those of query ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]`` of ``terms``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def segments(batches, n_terms: int, n_docs: int, length: int) -> Iterator[Segment]:
    """Segments of at most SEGMENT postings, or one batch."""
    held, size = [], 0

    def joined() -> Segment:
        doc_ids, n, sizes, terms, times = map(np.concatenate, zip(*held))
        norm = np.repeat(50 + 50 * n * n_docs // length, sizes)
        return Segment.of(doc_ids, sizes, terms, 1_000_000_000 * times // (1000 * times + 20 * norm), n_terms)

    for batch in batches:
        terms = batch.column("terms")
        sizes = np.diff(terms.offsets.to_numpy())
        # Documents without any of the terms can't be found.
        some = sizes > 0
        if not some.any():
            continue
        held.append((batch.column("doc_id").fill_null(_NO_ID).to_numpy()[some], batch.column("n_terms").to_numpy()[some],
                     sizes[some], terms.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)))
        size += len(held[-1][3])
        if size >= SEGMENT:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _search_all(index: DataFrame, queries: Queries, n_docs: int, length: int, k: int) -> DataFrame:
    """query, doc_id and score of each task's best documents."""
    def run(batches):
        n = len(queries.bounds) - 1
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * n
        weights = np.zeros(len(queries.weights), np.int64)
        for segment in segments(batches, len(weights), n_docs, length):
            for i in range(n):
                terms = queries.terms[queries.bounds[i] : queries.bounds[i + 1]]
                weights[terms] = queries.weights[terms]
                found[i] = search(segment, terms, weights, found[i], k)
                weights[terms] = 0
        ids = np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(n), [len(f[0]) for f in found]), pa.int32()), pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([np.empty(0, np.int64), *(f[0] for f in found)]))], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query int, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, key: str = "item_id", k: int = HITS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``key``, rank, doc_id and score.

    Equal scores are ordered by doc_id, null first. Rows of ``queries`` with equal keys
    are one query, and so are those with a null key. Null and empty texts find nothing
    and are never found; repeated documents are ranked each for itself.
    """
    spark = docs.sparkSession
    asked = corpus.kept(query_terms(queries, key))
    passes = max(1, math.ceil(asked.count() / TERMS_A_PASS))
    kind, out = queries.schema[key].dataType.simpleString(), []
    for number in range(passes):
        rows = (asked.where(F.pmod(F.xxhash64(F.col(key)), F.lit(passes)) == number)
                .groupBy(key).agg(F.sort_array(F.collect_list("term")).alias("terms")).toArrow().combine_chunks())
        if not len(rows):
            continue
        lists = rows.column("terms").combine_chunks()
        hashes = lists.flatten().to_numpy().view(np.uint64)
        known, terms = np.unique(hashes, return_inverse=True)
        index = corpus.kept(postings(docs, known))
        n_docs, length = index.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            continue
        held = document_counts(index, len(known))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
        sizes = np.diff(lists.offsets.to_numpy())
        hits = _search_all(index, Queries(np.concatenate([[0], np.cumsum(sizes)]), terms, weights), n_docs, length, k)
        names = spark.createDataFrame(list(enumerate(rows.column(key).to_pylist())), f"query int, `{key}` {kind}")
        # In two steps, so that no task gets the results of all others.
        order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
        hits = hits.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
        hits = top_k(top_k(hits, ["query", "part"], order, k), ["query"], order, k)
        out.append(hits.join(F.broadcast(names), "query").select(key, "rank", "doc_id", "score"))
    found = spark.createDataFrame([], f"`{key}` {kind}, rank int, doc_id long, score long")
    for part in out:
        found = found.unionByName(part)
    return found


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked(corpus.read(spark, data_dir, "documents"), corpus.read(spark, data_dir, "benchmark"))
