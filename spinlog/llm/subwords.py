"""SentencePiece encoding and decoding as joins over distinct words.

Each common word of the corpus becomes a lattice: its substrings of bounded length
are joined with the table of pieces, and the matches are the lattice's edges. A fold
over a word's edges picks its segmentation. Unigram models take the path with the
highest score (Viterbi). Merge-based models (BPE) define their segmentation by the
order of merges instead, so there the edges are applied in that order.

Most distinct words of a corpus occur once or twice. Joining them would cost more than
it saves, so they are folded where they stand, by the same rules. So are very long words
and those with several spaces in a row, whose pieces come before their own parts in the
order of merges. Which words count as common only changes the time that encoding takes.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spinlog.llm import corpus

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of the longest words that are joined with the table of pieces.
LONGEST_WORD = 100
#: Common words are counted in about this many documents, and so many of them are sent to every task (about 4 MB).
COMMON_SAMPLE, COMMON_WORDS = 4_000, 20_000
#: Characters up to which looking at all neighbours is faster than keeping a queue of them.
SHORT_WORD = 32
#: Texts encoded at once; a task remembers the rare words of so many.
TEXTS = 5_000

#: Pieces never cross from letters to other characters, so words end there and nowhere else.
_WORD = rf"{SPACE}*(?:[\p{{L}}\p{{M}}]+|[^\p{{L}}\p{{M}}{SPACE}]+|(?<={SPACE}))"


@dataclass
class Pieces:
    """A model's pieces: text, id and score, with the id of the piece for byte 0."""

    rows: list[tuple[str, int, float]]
    first_byte: int
    decoded: list[str]
    merges: bool = True

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        rows, decoded = [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            decoded.append(piece.encode().hex() if plain else piece[3:5] if model.is_byte(i) else "")
            if plain:
                rows.append((piece, i, model.get_score(i)))
        return cls(rows, model.piece_to_id("<0x00>"), decoded)


def normalized(text: Column) -> Column:
    """Spaces as visible marks, one more in front. Null and empty texts stay empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text == "", text).otherwise(F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE))))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and its ``edges``: cost, start, size and id of every piece found in it.

    A character without a piece of its own is an edge without an id, for its bytes.
    ``words`` are distinct. Numbering them keeps a word's edges together, so that
    grouping finds them sorted.
    """
    table = words.sparkSession.createDataFrame(pieces.rows, "piece string, id int, score double")
    longest = max(len(p) for p, _, _ in pieces.rows)
    left = F.length("word") - F.col("start")
    found = (words.select("word", F.monotonically_increasing_id().alias("n"))
             .select("n", "word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
             .select("n", "word", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), left))).alias("size"))
             .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size"))))
    # The piece table is as large as the model's vocabulary, whatever the corpus.
    found = found.join(F.broadcast(table), "piece", "left").where("id is not null or size = 1")
    return found.groupBy("n", "word").agg(F.collect_list(F.struct(
        (-F.coalesce("score", F.lit(-1e9))).alias("cost"), "start", "size", "id")).alias("edges")).drop("n")


def _ids(word: Column, edge: Column, first_byte: int) -> Column:
    """The edge's id, or those of its character's bytes."""
    octets = F.hex(F.encode(F.substring(word, edge["start"] + 1, F.lit(1)), "UTF-8"))
    return F.when(edge["id"].isNotNull(), F.array(edge["id"])).otherwise(F.transform(
        F.sequence(F.lit(1), F.length(octets), F.lit(2)), lambda k: F.conv(F.substring(octets, k, F.lit(2)), 16, 10).cast("int") + first_byte))


def _block(size: Column) -> Column:
    """The cuts of one undivided piece: set at both ends only."""
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), size - 1), F.lit("1"))


def merged(word: Column, edges: Column, first_byte: int) -> Column:
    """Ids after joining neighbours in the order of the pieces' ranks, from the left."""
    def join(cuts: Column, e: Column) -> Column:
        inside = F.substring(cuts, e["start"] + 1, e["size"] + 1)
        fits = inside.startswith("1") & inside.endswith("1") & (F.length(F.translate(inside, "0", "")) == 3)
        return F.when(fits, F.overlay(cuts, _block(e["size"]), e["start"] + 1)).otherwise(cuts)

    joins = F.sort_array(F.filter(edges, lambda e: e["size"] > 1))
    cuts = F.aggregate(joins, F.repeat(F.lit("1"), F.length(word) + 1), join)
    steps = F.transform(edges, lambda e: F.struct(e["start"].alias("start"), e["size"].alias("size"), e["id"].alias("id")))
    final = F.aggregate(F.sort_array(steps), F.struct(cuts.alias("cuts"), F.array().cast("array<int>").alias("ids")), lambda s, e: F.struct(
        s["cuts"].alias("cuts"), F.when(F.substring(s["cuts"], e["start"] + 1, e["size"] + 1) == _block(e["size"]),
                                        F.concat(s["ids"], _ids(word, e, first_byte))).otherwise(s["ids"]).alias("ids")))
    return final["ids"]


def best_path(word: Column, edges: Column, first_byte: int) -> Column:
    """Ids on the cheapest path through the lattice (Viterbi)."""
    steps = F.sort_array(F.transform(edges, lambda e: F.struct(
        (e["start"] + e["size"]).alias("end"), e["start"].alias("start"), e["cost"].alias("cost"), e["id"].alias("id"))))
    start = F.array(F.struct(F.lit(0.0).alias("cost"), F.array().cast("array<int>").alias("ids")))

    def extend(best: Column, e: Column) -> Column:
        before = F.get(best, e["start"])
        path = F.struct((before["cost"] + e["cost"]).alias("cost"), F.concat(before["ids"], _ids(word, e, first_byte)).alias("ids"))
        known = F.get(best, e["end"])
        return F.when(known.isNull() | (path["cost"] < known["cost"]),
                      F.concat(F.slice(best, F.lit(1), e["end"]), F.array(path))).otherwise(best)

    return F.element_at(F.aggregate(steps, start, extend), -1)["ids"]


class Words(dict):
    """Places of words in a list of ids; words that are not in it yet are folded and added.

    The time for a word grows with its length, not with the square of it.
    """

    def __init__(self, words: list[str], pieces: Pieces):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.pieces, self.table, self.added = pieces, {}, []

    def __missing__(self, word: str) -> int:
        self.added.append(self.fold(word))
        self[word] = place = len(self)
        return place

    def fold(self, word: str) -> list[int]:
        self.table = self.table or {piece: (-score, i) for piece, i, score in self.pieces.rows}
        ends = self._merged(word) if self.pieces.merges else self._best_path(word)
        ids, find = [], self.table.get
        for start, end in zip(ends, ends[1:]):
            known = find(word[start:end])
            ids += [known[1]] if known else [self.pieces.first_byte + b for b in word[start:end].encode()]
        return ids

    def _merged(self, word: str) -> list[int]:
        """Ends of the parts left after joining the neighbours that make the best piece, from the left, until none do."""
        return self._merged_short(word) if len(word) <= SHORT_WORD else self._merged_long(word)

    def _merged_short(self, word: str) -> list[int]:
        table, none = self.table, (float("inf"),)
        ends = list(range(len(word) + 1))
        # The cost of joining each part with the next one.
        costs = [table.get(word[i : i + 2], none)[0] for i in range(len(word) - 1)]
        while costs and (least := min(costs)) != none[0]:
            at = costs.index(least)
            del ends[at + 1], costs[at]
            if at < len(costs):
                costs[at] = table.get(word[ends[at] : ends[at + 2]], none)[0]
            if at:
                costs[at - 1] = table.get(word[ends[at - 1] : ends[at + 1]], none)[0]
        return ends

    def _merged_long(self, word: str) -> list[int]:
        size, heap = len(word), []
        after, before = list(range(1, size + 1)), list(range(-1, size))

        def offer(a: int) -> None:
            b = after[a]
            known = self.table.get(word[a : after[b]]) if b < size else None
            if known:
                heappush(heap, (known[0], a, b, after[b]))

        for a in range(size):
            offer(a)
        while heap:
            _, a, b, c = heappop(heap)
            if after[a] == b and after[b] == c:
                after[a], after[b], before[c] = c, 0, a
                offer(a)
                if a:
                    offer(before[a])
        ends = [0]
        while ends[-1] < size:
            ends.append(after[ends[-1]])
        return ends

    def _best_path(self, word: str) -> list[int]:
        longest, cost, before = max(map(len, self.table)), [0.0], [0]
        for b in range(1, len(word) + 1):
            paths = [(cost[a] + self.table.get(word[a:b], (1e9,))[0], a) for a in range(max(0, b - longest), b)
                     if a == b - 1 or word[a:b] in self.table]
            best, start = min(paths)
            cost.append(best)
            before.append(start)
        ends = [len(word)]
        while ends[-1]:
            ends.append(before[ends[-1]])
        return ends[::-1]


def common_words(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``word`` and its ``ids`` for the most frequent words of a sample of ``docs``."""
    share = min(1.0, COMMON_SAMPLE / max(1, docs.count()))
    texts = docs.select(normalized(F.col("text")).alias("text")).where(corpus.sampled(F.col("text"), share))
    words = (texts.select(F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"))
             .where((F.length("word") <= LONGEST_WORD) & ~F.contains("word", F.lit(3 * SPACE)))
             .groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(COMMON_WORDS))
    chosen = (merged if pieces.merges else best_path)(F.col("word"), F.col("edges"), pieces.first_byte)
    return lattice(corpus.kept(words).select("word").repartition("word"), pieces).select("word", chosen.alias("ids"))


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and token ids of every row of ``docs``. A null or empty text has none."""
    table = common_words(docs, pieces).toArrow()
    common = table.column("word").to_pylist()
    lists = table.column("ids").combine_chunks()
    bounds, flat = (lists.offsets.to_numpy(), lists.values.to_numpy()) if len(common) else (np.zeros(1, int), np.empty(0, np.int32))

    def assemble(batches):
        import regex

        find = regex.compile(_WORD).findall
        for batch in (b.slice(lo, TEXTS) for b in batches for lo in range(0, len(b), TEXTS)):
            place, starts, values = Words(common, pieces), bounds, flat
            found = [np.fromiter(map(place.__getitem__, find(text)), np.int64) for text in batch.column("text").to_pylist()]
            if place.added:
                starts = np.append(starts, starts[-1] + np.cumsum([len(x) for x in place.added]))
                values = np.concatenate([values, *place.added]).astype(np.int32)
            at = np.concatenate(found)
            sizes = starts[at + 1] - starts[at]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = values[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes)]
            texts = ends[np.concatenate([[0], np.cumsum([len(x) for x in found])])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(texts, pa.int32()), pa.array(ids, pa.int32()))],
                ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), normalized(F.col("text")).alias("text"))
    return rows.mapInArrow(assemble, "doc_id long, ids array<int>")


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text that a list of ids stands for."""
    table = F.from_json(F.lit(json.dumps(pieces.decoded)), "array<string>")
    octets = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
    return F.substring(F.replace(F.decode(octets, "UTF-8"), F.lit(SPACE), F.lit(" ")), F.lit(2), F.lit(2**31 - 1))


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids and the text read back from them, for every row of ``docs``."""
    pieces = Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encode(docs, pieces).select("doc_id", F.size("ids").alias("n_tokens"), "ids", decode(F.col("ids"), pieces).alias("text"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and its text restored from them."""
    return encode_and_decode(corpus.read(spark, data_dir, "documents"))
