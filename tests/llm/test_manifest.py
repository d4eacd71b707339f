"""Manifests against a plain recursive version of the same trees. All texts are made up for the tests."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spinlog.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def climb(nodes):
    """The root, and the siblings of each node on the way to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p // 8 * 8 : p // 8 * 8 + 8]
            proofs[i].append((run[: p % 8], run[p % 8 + 1 :]))
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [p // 8 for p in at]
    return nodes[0], proofs


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = own, *climb([leaf(r) for r in own])
    root, above = climb([trees[lang][1] for lang in langs])
    out = []
    for lang, top in zip(langs, above):
        own, subroot, proofs = trees[lang]
        for row, proof in zip(own, proofs):
            steps = proof + top
            lost = zlib.crc32(str(row[0] if row[0] is not None else "").encode()) % 3 == 0
            text = row[1] and "".join(c.lower() if c.isascii() else c for c in row[1])
            node = leaf((row[0], text, *row[2:])) if lost else leaf(row)
            for before, after in steps:
                node = h(*before, node, *after)
            out.append((row[0], leaf(row), subroot, root, h(*[d for b, a in steps for d in b + a]), node, node == root))
    return out


def key(row):
    return tuple(str(v) for v in row)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(1)
    langs = ["en"] * 6 + [None, "de", "é", "", "EN", *"abcdefgh"]
    found = [(i * 7 % 1000, f"Text {i} Ä\n" * rnd.randrange(3), rnd.choice(langs), "s", i) for i in range(400)]
    return found + [(None, None, None, None, None), (3, "Again", "en", "s", 1), (3, "Again", "en", "s", 1), (5000, "Alone", "zz", None, 2)]


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_audit_matches_a_plain_tree(spark, rows, block_levels):
    """Every third document arrives without its capitals."""
    docs = spark.createDataFrame(rows, DOCS)
    lost = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 3 == 0
    received = F.when(lost, F.translate("text", "TA", "ta")).otherwise(F.col("text"))
    got = manifest.audit(manifest.build(docs, received, block_levels), block_levels).collect()
    assert sorted(map(key, got)) == sorted(map(key, expected(rows)))
    assert {r.verified for r in got} == {True, False}
    assert all(r.verified for r in manifest.audit(manifest.build(docs, block_levels=block_levels), block_levels).collect())


def test_proofs_of_a_few_documents(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    built = manifest.build(docs, block_levels=2)
    wanted = spark.createDataFrame([(3,), (7,), (5000,), (99999,)], "doc_id long")
    got = manifest.proofs(built, wanted, block_levels=2).collect()
    assert sorted(r.doc_id for r in got) == [3] * (2 + sum(r[0] == 3 for r in rows[:400])) + [7, 5000]
    assert {manifest.fold(r.leaf, [(s.before, s.after) for s in r.proof]) for r in got} == {built.root}
    assert manifest.fold(h("forged"), [(s.before, s.after) for s in got[0].proof]) != built.root


def test_missing_nodes_are_the_fewest():
    assert list(manifest.missing(list(range(64)), 64)) == []
    assert sorted(manifest.missing([0, 9], 64)) == sorted(
        [(0, i) for i in range(1, 8)] + [(0, 8)] + [(0, i) for i in range(10, 16)] + [(1, i) for i in range(2, 8)])


def test_empty_tables_and_extra_columns(spark, rows):
    empty = spark.createDataFrame([], DOCS)
    assert manifest.audit(manifest.build(empty)).count() == 0
    docs = spark.createDataFrame(rows[:20], DOCS).selectExpr("*", "1 as tree", "2 as place", "'x' as digest", "0 as size")
    assert all(r.verified for r in manifest.audit(manifest.build(docs)).collect())
