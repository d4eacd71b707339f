"""Texts that share at least three quarters of their five-word shingles.

Equal shingle sets count as one text. Texts meet in blocks, by the smallest values
that each of ``KEYS`` pairs of hash functions takes on their shingles: texts at the
limit miss all blocks with a chance below 1e-9, and a passage that many texts share
rarely gives both values. Within a block, each text is first compared with a few
leaders of other groups, which joins large groups of near copies with a few tests per
text. What is still apart is searched by a signature tree: nodes hold the OR of
their texts' shingle bitmaps and the range of their sizes, and two nodes are only
opened if texts below them could overlap enough. All pairs found are verified on
their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spinlog.llm import corpus
from spinlog.llm.components import components
from spinlog.llm.word_hashes import mix, shingles, words

WIDTH, PERCENT = 5, 75
KEYS, BITS = 26, 2048
#: Leaders of a block in each turn of comparing texts with leaders.
LEADERS = (1, 8)
#: Texts in a leaf of the tree, and children of an inner node.
LEAF, FANOUT = 256, 8

#: Odd factors: shingle hashes are well mixed, so each product puts them in another order.
_FACTORS = mix(np.arange(1, 2 * KEYS + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text."""
    for block in words(texts):
        h, bounds = shingles(block, WIDTH)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(h[lo:hi])


def _set_id(own: np.ndarray) -> int:
    return int(mix(mix(own + np.uint64(7)).sum(keepdims=True) + np.uint64(len(own)))[0]) >> 1


def _keys(own: np.ndarray) -> np.ndarray:
    least = mix(np.array([(own * factor).min() for factor in _FACTORS]) + _FACTORS)
    return mix(least[:KEYS] + least[KEYS:]).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Size, id, block keys and bitmap of each row's shingle set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, name, keys, bits = [], [], [], []
            for own in _sets(batch.column("text")):
                size.append(len(own))
                name.append(_set_id(own) if len(own) else None)
                keys.append(_keys(own) if len(own) else None)
                marked = np.zeros(BITS, bool)
                marked[own & np.uint64(BITS - 1)] = True
                bits.append(np.packbits(marked).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(size, pa.int64()), pa.array(name, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "text_id", "n_shingles", "set_id", "keys", "bits"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        sketch, "doc_id long, text_id long, n_shingles long, set_id long, keys array<long>, bits binary")


def most_overlap(n_a: np.ndarray, n_b: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """The most shingles that two sets can share.

    Each bit set on one side only stands for a shingle that the other side lacks.
    ``bits_b`` may be the OR of several bitmaps if ``n_b`` is their largest size.
    """
    lacking_a = np.bitwise_count(bits_a & ~bits_b).sum(axis=-1, dtype=np.int64)
    return np.minimum(n_a - lacking_a, n_b)


def enough(overlap: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes with this overlap are linked."""
    return 100 * overlap >= PERCENT * (n_a + n_b - overlap)


def _could_link(n_a: str, bits_a: str, n_b: str, bits_b: str) -> Column:
    @F.arrow_udf("boolean")
    def test(n_a: pa.Array, bits_a: pa.Array, n_b: pa.Array, bits_b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (bits_a, bits_b))
        m, n = n_a.to_numpy(), n_b.to_numpy()
        return pa.array(enough(np.minimum(most_overlap(m, n, a, b), most_overlap(n, m, b, a)), m, n))

    return test(n_a, bits_a, n_b, bits_b)


def _bitmaps(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)


_TREE = "key long, leaf long, low long, high long, any binary, set_id array<long>, root array<long>, n array<long>, bits binary"


def leaves(members: DataFrame) -> DataFrame:
    """Cuts each block, sorted by size, into leaves of up to LEAF texts.

    A range partitioning spreads a large block over many tasks.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, name, root, n = (batch.column(c).to_numpy() for c in ("key", "set_id", "root", "n"))
            if not len(key):
                continue
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint8).reshape(len(key), -1)
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            place = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
            at = np.flatnonzero(place % LEAF == 0)
            ends = np.append(at, len(key))
            offsets = pa.array(ends, pa.int32())
            packed = [bits[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
            columns = [
                pa.array(key[at]), pa.array(np.minimum.reduceat(name, at)), pa.array(n[at]), pa.array(n[ends[1:] - 1]),
                pa.array([x.tobytes() for x in np.bitwise_or.reduceat(bits, at)], pa.binary()),
                *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (name, root, n)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _TREE.split(", ")])

    return (members.select("key", "set_id", "root", "n", "bits").repartitionByRange("key", "n")
            .sortWithinPartitions("key", "n", "set_id").mapInArrow(cut, _TREE))


def traverse(nodes: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a block's leaves below which linked texts may lie, found from the tree's top down."""
    nodes = nodes.sort_values(["low", "high", "leaf"], ignore_index=True)
    levels = [(nodes.low.to_numpy(), nodes.high.to_numpy(), _bitmaps(nodes["any"]))]
    while len(levels[-1][0]) > 1:
        low, high, bits = levels[-1]
        at = np.arange(0, len(low), FANOUT)
        levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.bitwise_or.reduceat(bits, at)))
    a, b = np.zeros(1, int), np.zeros(1, int)
    for depth in reversed(range(len(levels))):
        low, high, bits = levels[depth]
        if depth < len(levels) - 1:
            child = np.arange(FANOUT)
            a, b = (np.repeat(a * FANOUT, FANOUT**2) + np.tile(np.repeat(child, FANOUT), len(a)),
                    np.repeat(b * FANOUT, FANOUT**2) + np.tile(child, len(b) * FANOUT))
            inside = (a <= b) & (b < len(low))
            a, b = a[inside], b[inside]
        keep = np.zeros(len(a), bool)
        for lo in range(0, len(a), 4096):
            i, j = a[lo : lo + 4096], b[lo : lo + 4096]
            common = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64)
            # Sets of m <= n texts need 0.75 n <= m, and bits in common unless they share nothing.
            keep[lo : lo + 4096] = (100 * np.minimum(high[i], high[j]) >= PERCENT * np.maximum(low[i], low[j])) & (common > 0)
        a, b = a[keep], b[keep]
    leaf = nodes.leaf.to_numpy()
    return pd.DataFrame({"key": nodes.key.iloc[0], "leaf": leaf[a], "other": leaf[b]})


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts of two leaves that may be linked and aren't yet joined."""
    for batch in batches:
        found = [np.empty((2, 0), np.int64)]
        sides = []
        for side in ("", "o_"):
            ends = batch.column(f"{side}set_id").offsets.to_numpy()
            flat = [batch.column(side + c).values.to_numpy() for c in ("set_id", "root", "n")]
            sides.append((ends, *flat, batch.column(f"{side}bits")))
        for row in range(len(batch)):
            (a, root_a, n_a, bits_a), (b, root_b, n_b, bits_b) = (
                (*(x[ends[row] : ends[row + 1]] for x in flat), np.frombuffer(bits[row].as_buffer(), np.uint64).reshape(-1, BITS // 64))
                for ends, *flat, bits in sides)
            i, j = np.nonzero((root_a[:, None] != root_b[None]) & enough(np.minimum(n_a[:, None], n_b[None]), n_a[:, None], n_b[None]))
            overlap = np.minimum(most_overlap(n_a[i], n_b[j], bits_a[i], bits_b[j]), most_overlap(n_b[j], n_a[i], bits_b[j], bits_a[i]))
            keep = enough(overlap, n_a[i], n_b[j])
            found.append(np.stack([a[i[keep]], b[j[keep]]]))
        pairs = np.concatenate(found, axis=1)
        pairs = np.unique(np.sort(pairs, axis=0)[::-1], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def search(members: DataFrame) -> DataFrame:
    """Pairs of texts of a block that may be linked, by dual traversal of its signature tree."""
    tree = corpus.kept(leaves(members))
    data = ["set_id", "root", "n", "bits"]
    # Few blocks have several leaves; once these are known, the other leaves need no shuffle.
    large = corpus.sent_if_small(corpus.kept(tree.groupBy("key").count().where("count > 1").select("key")))
    alone = tree.join(large, "key", "left_anti").select(*data, *(F.col(c).alias(f"o_{c}") for c in data))
    tree = tree.join(large, "key", "left_semi")
    pairs = (tree.select("key", "leaf", "low", "high", "any")
             .groupBy("key").applyInPandas(traverse, "key long, leaf long, other long"))
    other = tree.select("key", F.col("leaf").alias("other"), *(F.col(c).alias(f"o_{c}") for c in data))
    opened = (pairs.join(tree.select("key", "leaf", *data), ["key", "leaf"]).join(other, ["key", "other"])
              .select(*data, *(f"o_{c}" for c in data)))
    return alone.union(opened).mapInArrow(compare, "a long, b long").distinct()


def verified(pairs: DataFrame, sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are alike enough. Only texts in a pair are read again."""
    pairs = corpus.kept(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = (sketched.join(wanted, "set_id", "left_semi").groupBy("set_id")
             .agg(F.min(F.struct("doc_id", "text_id")).alias("one")).select("set_id", "one.*"))
    texts = corpus.sent_if_small(corpus.kept(texts))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array([x.view(np.int64) for x in _sets(batch.column("text"))], pa.list_(pa.int64()))],
                ["set_id", "own"])

    rows = docs.select(F.col("doc_id").alias("_doc"), "text")
    sets = corpus.kept(
        rows.join(texts, rows["_doc"].eqNullSafe(texts["doc_id"]) & (F.xxhash64("text") == texts["text_id"]))
        .select("set_id", "text").mapInArrow(full, "set_id long, own array<long>").dropDuplicates(["set_id"]))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("own").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("own").alias("y")), "b")
            .select("a", "b", F.size("x").alias("m"), F.size("y").alias("n"), shared.alias("shared"))
            .where(100 * F.col("shared") >= PERCENT * (F.col("m") + F.col("n") - F.col("shared"))).select("a", "b"))


def led(members: DataFrame, bitmaps: DataFrame, leaders: int) -> DataFrame:
    """Pairs of a text and a leader of its block that may be linked and aren't yet joined.

    The order that picks leaders is the same in all blocks, so blocks of one group
    mostly agree on them. Bitmaps are only looked up for texts of similar size.
    """
    first = [F.min(F.struct(F.xxhash64("set_id", F.lit(turn)), F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("root").alias("other"))) for turn in range(leaders)]
    chosen = members.groupBy("key").agg(F.array(*first).alias("leaders")).select("key", F.explode(F.array_distinct("leaders")).alias("leader"))
    return (members.join(chosen.select("key", "leader.b", "leader.n_b", "leader.other"), "key").where("root != other")
            .where(100 * F.least("n", "n_b") >= PERCENT * F.greatest("n", "n_b"))
            .select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), "b", "n_b").distinct()
            .join(bitmaps.toDF("a", "bits_a"), "a").join(bitmaps.toDF("b", "bits_b"), "b")
            .where(_could_link("n_a", "bits_a", "n_b", "bits_b")).select("a", "b"))


def apart(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of blocks that still hold several groups, with their new roots."""
    rooted = members.drop("root").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
    several = rooted.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("key")
    return rooted.join(several, "key", "left_semi")


def groups(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, n_shingles, root and component_id of every row of ``docs``.

    Words are parted by white space, A-Z read as a-z. A text with fewer than five words
    is one shingle; a null, empty or blank text has none and is linked with nothing.
    ``root`` marks the group and ``component_id`` is its smallest doc_id, null ids aside.
    """
    sketched = corpus.kept(sketches(docs))
    sets = sketched.where("set_id is not null").groupBy("set_id").agg(
        F.any_value("n_shingles").alias("n"), F.any_value("keys").alias("keys"), F.any_value("bits").alias("bits"),
        F.min("doc_id").alias("least"))
    sets = corpus.kept(sets)
    bitmaps = sets.select("set_id", "bits")
    keys = sets.select("set_id", "n", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    members = corpus.kept(keys.join(shared, "key").withColumn("root", F.col("set_id")))
    joined = None
    for leaders in LEADERS:
        found = verified(led(members, bitmaps, leaders), sketched, docs)
        joined = components(found if joined is None else joined.toDF("a", "b").union(found))
        members = corpus.kept(apart(members, joined))
    joined = components(joined.toDF("a", "b").union(verified(search(members.join(bitmaps, "set_id")), sketched, docs)))

    roots = sets.select("set_id", "least").join(joined, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), "least")
    names = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(names, "root").select("set_id", "root", "component_id")
    return sketched.join(named, "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", "root", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group: that with the smallest doc_id.

    Rows without any word are no copies of each other and stay; only exact repeats of a
    row's id and text go.
    """
    found = corpus.kept(groups(docs).groupBy("doc_id", "text_id").agg(
        F.any_value("root").alias("root"), F.count("*").alias("rows")))
    first = found.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "text_id")).alias("one"))
    row = F.struct("doc_id", "text_id")
    marked = found.join(first, "root", "left").select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_id"), (F.col("root").isNotNull() & (row != F.col("one"))).alias("_copy"),
        "rows").where("_copy or rows > 1")
    # Most rows are neither copies nor repeated, so only the few others are looked up.
    marked = corpus.sent_if_small(corpus.kept(marked))
    text_id = corpus.new_name(docs, "text_id")
    named = docs.withColumn(text_id, F.xxhash64("text"))
    here = named["doc_id"].eqNullSafe(marked["_doc"]) & (named[text_id] == marked["_id"])
    repeated = named.join(marked.where("not _copy"), here, "left_semi").dropDuplicates(["doc_id", text_id])
    return named.join(marked, here, "left_anti").union(repeated).drop(text_id)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return groups(corpus.read(spark, data_dir, "documents")).drop("text_id", "root")
