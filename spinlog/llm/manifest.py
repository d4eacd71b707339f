"""A Merkle manifest of a corpus: one digest for all documents, and proofs for each.

Documents are the leaves of one tree per language, in order of their ids; the trees'
roots are the leaves of a last tree, whose root stands for the whole corpus. A node is
the digest of up to eight nodes below it. Whoever holds only the root can check a
document with its proof: the other nodes of each run between the leaf and the root.

Leaves are handled in blocks that are whole subtrees. For the documents to prove, each
block lists the fewest nodes that it can't derive from them, all blocks fetch theirs in
one join, and the single proofs are put together inside the block. So the nodes that
proofs share are moved once for each block, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spinlog.llm import corpus

#: Nodes below one node, as a power of two.
BITS = 3
ARITY = 1 << BITS
#: Levels of a block: 4,096 leaves are handled together.
BLOCK_LEVELS = 4
#: Name of the tree above the languages' trees, which are named ``=`` and the language, or nothing for null.
TOP = "*"

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree string, level int, place long, digest string"


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of a document's fields, each with its length in bytes; ``text`` may replace its text."""
    fields = [text if name == "text" and text is not None else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in fields]), 256)


@dataclass
class Manifest:
    """``root``: the corpus's digest. ``leaves``: a row for each document with its ``tree``, its ``place`` there,
    the tree's ``size`` and ``tree_place``, and the number of ``trees``. ``nodes`` and ``top_nodes``: the inner
    nodes of the languages' trees, and all nodes of the tree above."""

    root: str
    leaves: DataFrame
    nodes: DataFrame
    top_nodes: DataFrame


def _width(size: int, level: int) -> int:
    """Nodes that a tree of ``size`` leaves has at ``level``."""
    return -(-size // (1 << (BITS * level)))


def inner_nodes(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """All nodes above the given ``leaves`` (tree, size, place, digest), with the size of their tree."""
    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, size, level = (table.column(c)[0].as_py() for c in ("tree", "size", "level"))
        digests, first = table.column("digest").to_pylist(), table.column("place")[0].as_py()
        out: list[tuple] = []
        for _ in range(block_levels):
            if _width(size, level) == 1:
                break
            digests = [digest(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)]
            level, first = level + 1, first >> BITS
            out += [(level, first + i, d) for i, d in enumerate(digests)]
        levels, places, found = zip(*out) if out else ((), (), ())
        return pa.table({"tree": pa.array([tree] * len(out), "string"), "level": pa.array(levels, "int32"),
                         "place": pa.array(places, "int64"), "digest": pa.array(found, "string"),
                         "size": pa.array([size] * len(out), "int64")})

    schema = f"{_NODE}, size long"
    widest = leaves.agg(F.max("size")).first()[0] or 0
    below, level, built = leaves.withColumn("level", F.lit(0)), 0, []
    while _width(widest, level) > 1:
        block = F.shiftright("place", BITS * block_levels).alias("block")
        built.append(corpus.kept(below.select("tree", "size", "level", "place", "digest")
                                 .groupBy("tree", block).applyInArrow(grow, schema)))
        level += block_levels
        below = built[-1].where(F.col("level") == level)
    out = leaves.sparkSession.createDataFrame([], schema)
    for part in built:
        out = out.unionByName(part)
    return out


def roots(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``tree`` and the digest of its root; that of a tree of one leaf is the leaf."""
    span = F.pow(F.lit(float(ARITY)), "level")
    return (leaves.where("size = 1").select("tree", "digest")
            .unionByName(nodes.where(F.col("size") <= span).select("tree", "digest")))


def build(docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of ``docs``.

    ``received`` is the text of a document as someone got it; its leaf is kept as
    ``received`` beside the true one, to be checked later. Null fields have a digest of
    their own; rows with equal or null ids are leaves like others, those with equal ids
    in the order of their digests. An empty table has the digest of nothing as its root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = corpus.kept(docs.select(
        "doc_id", tree.alias("tree"), leaf_digest().alias("digest"),
        leaf_digest(received).alias("received")))
    leaves = corpus.placed(rows, "tree", ["doc_id", "digest"])
    sizes = corpus.kept(leaves.groupBy("tree").agg(F.count("*").alias("size")))
    leaves = corpus.kept(leaves.join(corpus.sent_if_small(sizes), "tree"))
    nodes = inner_nodes(leaves, block_levels)

    n_trees = sizes.count()
    subroots = roots(leaves, nodes).select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest")
    top = corpus.kept(corpus.placed(subroots, "tree", ["name"]).withColumn("size", F.lit(n_trees).cast("long")))
    above = inner_nodes(top, block_levels)
    root = roots(top, above).first()
    names = top.select(F.col("name").alias("tree"), F.col("place").alias("tree_place"), F.col("size").alias("trees"))
    return Manifest(root["digest"] if root else digest([]), leaves.join(corpus.sent_if_small(names), "tree"), nodes,
                    top.select("tree", F.lit(0).alias("level"), "place", "digest").unionByName(above.drop("size")))


def missing(places: list[int], size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes that, with the leaves at ``places``, give a tree's root."""
    level, known = 0, set(places)
    while _width(size, level) > 1:
        for run in {p >> BITS for p in known}:
            for p in range(run << BITS, min((run + 1) << BITS, _width(size, level))):
                if p not in known:
                    yield level, p
        level, known = level + 1, {p >> BITS for p in known}


class Paths:
    """The nodes between a block's wanted leaves and the root, each derived once.

    ``fetched`` holds the digests of the missing nodes by (tree, level, place).
    """

    def __init__(self, tree: str, leaves: dict[int, str], size: int, tree_place: int, trees: int, fetched: dict):
        self.runs: list[dict[int, list[str]]] = []
        self._rest: dict[tuple[int, int], tuple] = {}
        self.levels = 0
        root = self._climb(tree, leaves, size, fetched)
        self.subroot, self.levels, self.tree_place = root, len(self.runs), tree_place
        self.root = self._climb(TOP, {tree_place: root}, trees, fetched)

    def _climb(self, tree: str, known: dict[int, str], size: int, fetched: dict) -> str:
        level = 0
        while _width(size, level) > 1:
            last = _width(size, level)
            runs = {run: [known[p] if p in known else fetched[tree, level, p]
                          for p in range(run << BITS, min((run + 1) << BITS, last))]
                    for run in {p >> BITS for p in known}}
            self.runs.append(runs)
            known = {run: digest(nodes) for run, nodes in runs.items()}
            level += 1
        return next(iter(known.values()))

    def proof(self, place: int, height: int = 0) -> tuple[tuple[str, str], ...]:
        """What stands before and after the node in its run, from ``height`` up to the root."""
        if height == self.levels:
            place = self.tree_place
        if height == len(self.runs):
            return ()
        if (height, place) not in self._rest:
            run, own = self.runs[height][place >> BITS], place & (ARITY - 1)
            step = ("".join(run[:own]), "".join(run[own + 1 :]))
            found = (step, *self.proof(place >> BITS, height + 1))
            if height == 0:
                return found
            self._rest[height, place] = found
        return self._rest[height, place]


def fold(leaf: str, proof: Iterable[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in proof:
        leaf = digest((before, leaf, after))
    return leaf


def _expand(manifest: Manifest, wanted: DataFrame | None, schema: str, columns, block_levels: int) -> DataFrame:
    """Calls ``columns(rows, paths)`` for every block of wanted leaves; it returns the block's output columns."""
    leaves = manifest.leaves
    if wanted is not None:
        leaves = leaves.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    leaves = leaves.withColumn("block", F.shiftright("place", BITS * block_levels))

    def list_missing(table: pa.Table) -> pa.Table:
        tree, block, size, tree_place, trees = (
            table.column(c)[0].as_py() for c in ("tree", "block", "size", "tree_place", "trees"))
        rows = [(tree, *node) for node in missing(table.column("place").to_pylist(), size)]
        rows += [(TOP, *node) for node in missing([tree_place], trees)]
        at, levels, places = zip(*rows) if rows else ((), (), ())
        return pa.table({"tree": pa.array([tree] * len(rows), "string"), "block": pa.array([block] * len(rows), "int64"),
                         "at": pa.array(at, "string"), "level": pa.array(levels, "int32"), "place": pa.array(places, "int64")})

    needed = corpus.kept(leaves.select("tree", "block", "size", "tree_place", "trees", "place").groupBy("tree", "block")
                         .applyInArrow(list_missing, "tree string, block long, at string, level int, place long"))
    # Blocks that are proved whole need nothing below their own root, so most nodes need not be read.
    lowest = needed.where(F.col("at") != TOP).agg(F.min("level")).first()[0]
    nodes = manifest.top_nodes
    if lowest is not None:
        nodes = nodes.unionByName(manifest.nodes.where(F.col("level") >= lowest).drop("size"))
    if lowest == 0:
        nodes = nodes.unionByName(manifest.leaves.select("tree", F.lit(0).alias("level"), "place", "digest"))
    fetched = (needed.join(nodes.withColumnRenamed("tree", "at"), ["at", "level", "place"])
               .select("tree", "block", "at", "level", F.col("place").alias("node"), F.col("digest").alias("found")))

    def expand(rows: pa.Table, found: pa.Table) -> pa.Table:
        names = [f.split()[0] for f in schema.split(", ")]
        if not len(rows):
            return pa.table({n: [] for n in names})
        at = zip(*(found.column(c).to_pylist() for c in ("at", "level", "node")))
        place, leaf = rows.column("place").to_pylist(), rows.column("digest").to_pylist()
        size, tree_place, trees = (rows.column(c)[0].as_py() for c in ("size", "tree_place", "trees"))
        paths = Paths(rows.column("tree")[0].as_py(), dict(zip(place, leaf)), size, tree_place, trees,
                      dict(zip(at, found.column("found").to_pylist())))
        return pa.table(dict(zip(names, columns(rows, paths))))

    return (leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expand, schema))


def proofs(manifest: Manifest, wanted: DataFrame | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """doc_id, leaf and the proof of each document whose id is in ``wanted`` (all by default).

    A proof lists, from the leaf to the root, the digests before and after the node in its run.
    """
    def columns(rows: pa.Table, paths: Paths):
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        steps = [[{"before": b, "after": a} for b, a in paths.proof(p)] for p in rows.column("place").to_pylist()]
        return rows.column("doc_id"), rows.column("digest"), pa.array(steps, pa.list_(step))

    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    return _expand(manifest, wanted, f"doc_id {id_type}, leaf string, proof array<struct<before:string,after:string>>",
                   columns, block_levels)


def audit(manifest: Manifest, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Checks every document as received against the manifest's root.

    ``proof_sha256`` is the digest of its proof, ``folded_root`` what the received leaf
    and the proof lead to; ``verified`` tells whether that is the manifest's root.
    """
    def columns(rows: pa.Table, paths: Paths):
        found = [paths.proof(p) for p in rows.column("place").to_pylist()]
        return (rows.column("doc_id"), rows.column("digest"), pa.array([paths.subroot] * len(found)),
                pa.array([digest(part for step in proof for part in step) for proof in found]),
                pa.array([fold(leaf, proof) for leaf, proof in zip(rows.column("received").to_pylist(), found)]))

    id_type = manifest.leaves.schema["doc_id"].dataType.simpleString()
    rows = _expand(manifest, None, f"doc_id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string",
                   columns, block_levels)
    return rows.select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), "proof_sha256", "folded_root",
                       (F.col("folded_root") == manifest.root).alias("verified"))
