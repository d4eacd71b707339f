"""Token ids of a corpus in wavelet matrices, one compressed file per shard.

A wavelet matrix keeps the ids bit by bit: plane after plane, each in the order
that the plane before sorted the ids into. With running counts of the set bits it
answers which id stands at a place, how often an id occurs in a range and where,
all without unpacking the shard.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spinlog.llm import corpus
from spinlog.workspace import checkpoint_root

TOKENIZER = "byte_bpe_50k.json"
#: Id after each document, and the ids that a shard is closed at.
END_ID, SHARD_TOKENS = 0, 2_000_000
#: Bits between two running counts.
_STEP = 512
#: White space in a row, and single spaces without other white space beside them.
_RUN, _SINGLE = re.compile(r"\s\s"), re.compile(r" (?<=\S )(?=\S)")


def split_words(text: str) -> list[str]:
    """The text cut before every single space; white space in a row stays whole, with what it touches."""
    if "\0" in text or _RUN.search(text):
        first, *others = _SINGLE.split(text)
        return [first, *(" " + word for word in others)]
    return text.replace(" ", "\0 ").split("\0")


class WaveletMatrix:
    """Ids with constant-time rank per plane, held in two byte strings."""

    def __init__(self, size: int, width: int, planes: bytes, counts: bytes):
        self.size, self.width = size, width
        self.planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
        self.counts = np.frombuffer(counts, np.uint32).reshape(width, -1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        left = ids.astype(np.uint16 if width <= 16 else np.uint32)
        blocks = len(ids) // _STEP + 1
        planes, counts = np.zeros((width, blocks * _STEP // 8), np.uint8), np.zeros((width, blocks + 1), np.uint32)
        for plane in range(width):
            bits = ((left >> (width - 1 - plane)) & 1).astype(bool)
            packed = np.packbits(bits)
            planes[plane, : len(packed)] = packed
            counts[plane, 1:] = np.cumsum(np.bitwise_count(planes[plane].reshape(blocks, -1)).sum(axis=1, dtype=np.uint32))
            left = np.concatenate([left[~bits], left[bits]])
        return cls(len(ids), width, planes.tobytes(), counts.tobytes())

    def _bit(self, plane: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[plane, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1

    def _ones(self, plane: int, at: int) -> int:
        """Set bits before ``at``."""
        block = at // _STEP
        inside = np.unpackbits(self.planes[plane, block * _STEP // 8 : at // 8 + 1])[: at - block * _STEP]
        return int(self.counts[plane, block]) + int(inside.sum())

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.counts[plane, -1])

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for plane in range(self.width):
            bit = int(self._bit(plane, np.array(at)))
            ones = self._ones(plane, at)
            value, at = 2 * value + bit, self._zeros(plane) + ones if bit else at - ones
        return value

    def _range(self, value: int, lo: int, hi: int) -> tuple[int, int]:
        """Where the last plane's order keeps the ``value``s of the places lo to hi."""
        if value >> self.width:
            return 0, 0
        for plane in range(self.width):
            a, b = self._ones(plane, lo), self._ones(plane, hi)
            if value >> (self.width - 1 - plane) & 1:
                lo, hi = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                lo, hi = lo - a, hi - b
        return lo, hi

    def count(self, value: int, lo: int = 0, hi: int | None = None) -> int:
        """How often an id occurs from ``lo`` to before ``hi``."""
        lo, hi = self._range(value, lo, self.size if hi is None else hi)
        return hi - lo

    def locate(self, value: int) -> np.ndarray:
        """All places of an id, ascending."""
        lo, hi = self._range(value, 0, self.size)
        at = np.arange(lo, hi)
        for plane in reversed(range(self.width)):
            bits = np.unpackbits(self.planes[plane], count=self.size).astype(bool)
            zeros = self._zeros(plane)
            at = np.flatnonzero(bits)[at - zeros] if value >> (self.width - 1 - plane) & 1 else np.flatnonzero(~bits)[at]
        return np.sort(at)

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, np.uint16 if self.width <= 16 else np.uint32)
        for plane in reversed(range(self.width)):
            bits = np.unpackbits(self.planes[plane], count=self.size).view(bool)
            zeros, out = self._zeros(plane), np.empty_like(values)
            out[~bits] = values[:zeros]
            out[bits] = values[zeros:] | (1 << (self.width - 1 - plane))
            values = out
        return values.astype(np.uint32)


class Encoder(dict):
    """Token ids of texts; each distinct word is encoded once.

    A byte-level tokenizer cuts before every single space between two other characters,
    so a text's ids are those of its words in a row. It keeps white space of any kind in
    a row together, so nothing is cut there.
    """

    #: Words remembered at most, and new ones encoded in a row.
    MOST, ROW = 1_000_000, 100

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write a space as "Ġ".
        pieces = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(pieces.values()) + 1, bool)
        self.spaced[[i for piece, i in pieces.items() if piece.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = code = len(self)
        return code

    def _tokenized(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array(list(chain.from_iterable(found)), np.uint32), np.array([len(x) for x in found], np.int64)

    def _in_rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words with one space each, in front: a row of them costs less than each alone.

        As many ids start with a space as there are words, so each such id begins a word.
        """
        ids, _ = self._tokenized(["".join(row) for row in batched(words, self.ROW)])
        begins = np.flatnonzero(self.spaced[ids])
        return (ids, np.diff(begins, append=len(ids))) if len(begins) == len(words) else self._tokenized(words)

    def _learn(self) -> None:
        single = np.array([w[:1] == " " and w.count(" ") == 1 and not w[-1].isspace() for w in self.new], bool)
        row_ids, row_sizes = self._in_rows(list(compress(self.new, single)))
        other_ids, other_sizes = self._tokenized(list(compress(self.new, ~single)))
        sizes = np.concatenate([row_sizes, other_sizes])
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        place = np.argsort(np.concatenate([np.flatnonzero(single), np.flatnonzero(~single)]))
        self.ids = np.concatenate([self.ids, row_ids, other_ids])
        self.starts, self.sizes = np.concatenate([self.starts, starts[place]]), np.concatenate([self.sizes, sizes[place]])
        self.new = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) > self.MOST:
            self.forget()
        codes = [
            np.fromiter(map(self.__getitem__, split_words(t)), np.int64) if t else np.empty(0, np.int64) for t in texts
        ]
        if self.new:
            self._learn()
        out = []
        for code in codes:
            lengths = self.sizes[code]
            ends = np.cumsum(lengths)
            shift = np.repeat(self.starts[code] - ends + lengths, lengths)
            out.append(self.ids[np.arange(len(shift)) + shift])
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


_STORED = "part int, shard int, n_tokens long, width int, doc_ids binary, lengths binary, planes binary, counts binary"


def write(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encodes all texts in ascending doc_id order and writes one file per shard to ``path``.

    A null text is empty, a null id comes first and reads back as null; equal ids are
    ordered by text.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            matrix = WaveletMatrix.build(ids)
            names = np.array([np.iinfo(np.int64).min if i is None else i for i, _ in held], np.int64)
            lengths = np.array([len(x) for _, x in held], np.uint32)
            values = (part, shard, len(ids), matrix.width, names.tobytes(), lengths.tobytes(),
                      matrix.planes.tobytes(), matrix.counts.tobytes())
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                              [c.split()[0] for c in _STORED.split(", ")])

        for batch in batches:
            for lo in range(0, len(batch), 1000):
                some = batch.slice(lo, 1000)
                ids = encoder(tokenizer).encode([t or "" for t in some.column("text").to_pylist()])
                for name, own in zip(some.column("doc_id").to_pylist(), ids, strict=True):
                    held.append((name, np.append(own, np.uint32(END_ID))))
                    size += len(own) + 1
                    if size >= shard_tokens:
                        yield close()
                        shard, held, size = shard + 1, [], 0
        if held:
            yield close()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encoded, _STORED).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every stored document, from the shard files."""
    shards = spark.read.schema(_STORED).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    # One row for each written partition is summed up here, however many documents there are.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    begins = sizes.select("part", "shard", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard"))
                                            - F.col("n_tokens")).alias("_inside"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["width"], row["planes"], row["counts"]).ids().astype("<u4")
                names, lengths = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["lengths"], np.uint32)
                ends = np.cumsum(lengths, dtype=np.int64)
                sums = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(names), row["part"], np.int32)), pa.array(np.full(len(names), row["shard"], np.int32)),
                     pa.array(names, mask=names == np.iinfo(np.int64).min), pa.array(ends - lengths),
                     pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    return (shards.mapInArrow(unpack, "part int, shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
            .join(begins, ["part", "shard"]).join(parts, "part")
            .select("doc_id", (F.col("_before") + F.col("_inside") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Stores the corpus as token ids and lists every document's place in the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write(corpus.read(spark, data_dir, "documents"), path, tokenizer)
    return read(spark, path)
