"""Document fingerprints by the I-Match method.

Words that occur in a middle share of all documents say most about a text: rarer
ones are often typing errors, more frequent ones say nothing. A text's distinct
words from that band are sorted and hashed. So are their intersections with random
subsets of the lexicon, from half of it down to a 256th. A small subset often holds
no changed word and still agrees, so the share of the smallest subsets that agree
measures how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spinlog.llm import corpus
from spinlog.llm.bit_table import BitTable, terms

#: Shares of all documents between which a word's document frequency must lie.
BAND = (0.002, 0.2)
#: Random lexicon halves, and how often each is halved again.
SUBSETS, HALVINGS = 8, 8
#: The smallest subsets with a word in them, by which two texts are compared.
VOTES = 12
#: Documents that one task pairs with their successors, and the most such ranges.
RANGE_ROWS, RANGES, EDGES = 2_000, 1 << 15, 128


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> BitTable:
    """The words within the band. At most (words per document / lower share) words qualify."""
    total = docs.count()
    found = (docs.select(F.explode(F.array_distinct(F.transform(terms(F.col("text")), lambda w: F.xxhash64(w)))).alias("h"))
             .groupBy("h").count().where(F.col("count").between(band[0] * total, band[1] * total)).select("h"))
    found = corpus.kept(found)
    return BitTable(found, found.count(), bits_each=16, probes=2)


def _halved(hashes: Column, bit: int) -> Column:
    return F.filter(hashes, lambda h: F.getbit(h, F.lit(bit)) == 0)


def fingerprint(df: DataFrame, text: str, out: str, words: BitTable) -> DataFrame:
    """Adds the array ``out``: the hash of each lexicon subset, smallest first (0: no word in it), then of all.

    A text without any banded word is known by the hash of the text itself.
    """
    hashes = F.array_distinct(F.transform(terms(F.col(text)), lambda w: F.xxhash64(w)))
    df = df.withColumn(f"_{out}", F.array_sort(F.filter(hashes, words.may_contain)))
    levels = [F.col(f"_{out}")] * SUBSETS
    hashed = [F.when(F.size(f"_{out}") > 0, F.xxhash64(f"_{out}")).otherwise(F.xxhash64(text))]
    made = [f"_{out}"]
    for level in range(HALVINGS):
        names = [f"_{out}_{level}_{k}" for k in range(SUBSETS)]
        df = df.withColumns({
            name: _halved(inside, 8 * k + level)
            for k, (name, inside) in enumerate(zip(names, levels, strict=True))})
        levels = [F.col(n) for n in names]
        hashed = [F.when(F.size(x) > 0, F.xxhash64(x)).otherwise(0) for x in levels] + hashed
        made += names
    return df.withColumn(out, F.array(*hashed)).drop(*made)


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing hashes among the smallest subsets in which either text has a word."""
    pairs = F.zip_with(a, b, lambda x, y: F.when((x != 0) | (y != 0), (x == y).cast("double")))
    known = F.slice(F.filter(pairs, lambda x: x.isNotNull()), 1, VOTES)
    return F.aggregate(known, F.lit(0.0), lambda s, x: s + x) / F.size(known)


def in_ranges(rows: DataFrame, key: str) -> DataFrame:
    """Adds ``_range``, which numbers ranges of ``key`` in ascending order.

    Ranges are cut by row count, however unevenly keys are spread: first EDGES for the
    whole table, then each of these again. Equal keys share a range.
    """
    def cuts(n: int) -> Column:
        return F.percentile_approx(key, [i / n for i in range(n)], 10_000)

    def place(edges: Column) -> Column:
        return F.size(F.filter(edges, lambda edge: edge <= F.col(key)))

    total, edges = rows.agg(F.count("*"), cuts(EDGES)).first()
    parts = max(1, min(RANGES, total // RANGE_ROWS) // EDGES)
    outer = rows.withColumn("_outer", place(F.array(*map(F.lit, sorted(set(edges or [0]))))))
    # At most EDGES + 1 rows of RANGES / EDGES numbers.
    inner = F.broadcast(corpus.kept(outer.groupBy("_outer").agg(cuts(parts).alias("_cuts"))))
    return (outer.join(inner, "_outer").withColumn("_range", (F.col("_outer") * (parts + 1) + place(F.col("_cuts"))).cast("long"))
            .drop("_outer", "_cuts"))


def with_next(docs: DataFrame) -> DataFrame:
    """Every document's row beside copies of the next range's first, grouped by ``_range``.

    Within a range, ``_order`` sorts rows by id, a null id first and equal ids by text.
    Rows with ``_lent`` only serve as the next document of the row before.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-(1 << 62))).alias("_id"))
    rows = in_ranges(rows, "_id")
    # One row per range: far fewer than documents, and about RANGES at most.
    firsts = sorted((r["_range"], r["_id"]) for r in rows.groupBy("_range").agg(F.min("_id").alias("_id")).collect())
    lent = docs.sparkSession.createDataFrame(
        [(own, first, firsts[i - 1][0], i == 0) for i, (own, first) in enumerate(firsts)],
        "_range long, _id long, _to long, _last boolean")
    rows = rows.join(F.broadcast(lent), ["_range", "_id"], "left")
    places = F.array(F.struct(F.col("_range"), F.lit(False).alias("_lent"), F.lit(False).alias("_last")),
                     F.struct(F.col("_to").alias("_range"), F.lit(True).alias("_lent"), F.col("_last")))
    placed = rows.select("doc_id", "text", "_id", F.explode(F.when(F.col("_to").isNull(), F.slice(places, 1, 1)).otherwise(places)).alias("_p"))
    return placed.select("doc_id", "text", "_p._range", "_p._lent", F.struct("_p._last", "_p._lent", "_id", "text").alias("_order"))


def compare_neighbours(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    In the edited form the last half of the characters gives way to the first as many
    of the next document (by doc_id; after the last comes the first). A null text counts
    as empty; an empty text is known by its own hash.
    """
    words = lexicon(docs, band)
    in_order = Window.partitionBy("_range").orderBy("_order")
    half = F.floor(F.length("text") / 2).cast("int")
    rows = with_next(docs).withColumn("_next", F.lead("text").over(in_order)).withColumn(
        "_edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                            F.substring(F.coalesce("_next", F.lit("")), F.lit(1), half)))
    rows = fingerprint(rows, "text", "_own", words)
    rows = rows.withColumn("_following", F.lead("_own").over(in_order)).where(~F.col("_lent")).drop("_order", "_next")
    rows = fingerprint(rows, "_edited", "_changed", words)

    def written(hashes: str) -> Column:
        return F.concat(F.lower(F.hex(F.element_at(hashes, -1))), F.array_join(F.transform(
            F.slice(hashes, 1, SUBSETS * HALVINGS), lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(0xFFFF))), 4, "0")), ""))

    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("_edited", "UTF-8"), 256).alias("edited_sha256"),
        written("_own").alias("fingerprint"), written("_changed").alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_changed")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_following")).alias("near_next"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, tried on an edited copy and on the next document."""
    return compare_neighbours(corpus.read(spark, data_dir, "documents"))
