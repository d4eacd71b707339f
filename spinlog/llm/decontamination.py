"""Benchmark passages that leaked into documents.

A document holds an item if a window of the item's length is similar enough to it, by
the exact similarity of five-word shingles, each weighing as often as it occurs. All
windows that can reach this are compared, so none is missed.

A similar window lacks at most a fixed share of an item's shingles, so it holds one of
any choice that is larger than this share. The item's rarest ones are chosen, and
only the words around them are searched. The test for them reads every document once
and shuffles nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spinlog.llm import corpus
from spinlog.llm.bit_table import BitTable, terms

SHINGLE, SIMILARITY = 5, 0.75


def shingled(words: Column) -> Column:
    """Hashes of all runs of five words; none if there are fewer."""
    return F.when(F.size(words) < SHINGLE, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                    lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)])))


def simhash(words: Column) -> Column:
    """64 bits, each the majority of that bit in the words' hashes."""
    half = F.size(words) / 2
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda out, bit: out.bitwiseOR(F.when(
        F.aggregate(words, F.lit(0).cast("bigint"), lambda n, h: n + F.getbit(h, bit)) > half,
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(0)))


def searched(items: DataFrame) -> DataFrame:
    """Each item's distinct shingles: how often and where first they occur, and if they are among its rarest."""
    before = Window.partitionBy("_item").orderBy("_items", "h").rowsBetween(Window.unboundedPreceding, -1)
    return (items.select("_item", "n_words", F.posexplode("item_shingles").alias("offset", "h"))
            .groupBy("_item", "n_words", "h").agg(F.count("*").alias("most"), F.min("offset").alias("offset"))
            .withColumn("_items", F.count("*").over(Window.partitionBy("h")))
            .withColumn("rare", F.coalesce(F.sum("most").over(before), F.lit(0)) <= (1 - SIMILARITY) * (F.col("n_words") - SHINGLE + 1))
            .drop("_items"))


def starts(shared: Column, n_words: Column, size: Column) -> Column:
    """Where windows that can be similar begin, with the shared shingles around each.

    ``shared`` are places of the item's shingles in the text, ascending. A best window
    begins at one of them; it is also tried where the item itself would begin.
    """
    held = F.least(n_words, size) - SHINGLE + 1
    least = F.ceil(SIMILARITY * (n_words - SHINGLE + 1 + held) / (1 + SIMILARITY) - 1e-9).cast("int")

    def windows(s: Column, i: Column) -> Column:
        around = F.slice(shared, F.greatest(F.lit(1), i + 1 - held), 2 * held)
        return F.when(F.get(shared, i + least - 1)["at"] - s["at"] < held, F.transform(
            F.array(s["at"], s["at"] - s["offset"]), lambda at: F.struct(
                F.greatest(F.lit(0), F.least(at, size - n_words)).alias("start"), around.alias("around"))))

    found = F.flatten(F.filter(F.transform(shared, windows), lambda w: w.isNotNull()))
    return F.transform(found, lambda w: F.struct(w["start"].alias("start"), F.filter(
        w["around"], lambda s: (s["at"] >= w["start"]) & (s["at"] < w["start"] + held)).alias("inside")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start_word, n_words, distance and similarity of every leaked item.

    One row for each row of ``docs`` and item, with the item's best window; ``_text`` is
    the hash of the row's text, and ``distance`` the number of bits in which the SimHashes
    of window and item differ. Case and punctuation don't count. Items of fewer than
    five words match nothing, as do null and empty texts.
    """
    items = corpus.kept(benchmark.select("item_id", F.transform(terms(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
                        .where(F.size("words") >= SHINGLE)
                        .select("item_id", F.monotonically_increasing_id().alias("_item"), F.size("words").alias("n_words"),
                                shingled(F.col("words")).alias("item_shingles"), simhash(F.col("words")).alias("item_bits")))
    places = corpus.kept(searched(items))
    rare = places.where("rare").select("_item", "n_words", "h")
    known = BitTable(rare.select("h").distinct(), rare.count())

    words = F.transform(terms(F.col("text")), lambda w: F.xxhash64(w))
    # The row number also keeps the optimizer from moving the filter below, with all it computes, under the word splitting.
    rows = docs.select("doc_id", "text").where("text is not null").select(
        "doc_id", F.monotonically_increasing_id().alias("_row"), F.xxhash64("text").alias("_text"), words.alias("words"))
    rows = rows.withColumn("shingles", shingled(F.col("words")))
    rows = rows.withColumn("at", F.filter(F.transform("shingles", lambda h, i: F.when(known.may_contain(h), i)), lambda i: i.isNotNull()))
    # Few rows are left from here on; they are written once, as the steps below read them twice.
    rows = corpus.kept(rows.where(F.size("at") > 0))

    anchors = rows.select("_row", F.size("words").alias("size"), F.explode(F.transform(
        "at", lambda i: F.struct(i.alias("at"), F.get("shingles", i).alias("h")))).alias("a")).select("_row", "size", "a.*")
    # Neighbouring anchors share one stretch, which reaches as far as any window that holds them.
    reach = F.col("n_words") - SHINGLE
    stretches = anchors.join(rare, "h").groupBy("_row", "_item", "n_words", "size", F.floor(F.col("at") / F.col("n_words")).alias("_part")).agg(
        F.greatest(F.lit(0), F.min(F.col("at") - reach)).alias("low"), F.max(F.col("at") + reach).alias("high"))
    shared = (stretches.join(rows.select("_row", "shingles"), "_row")
              .select("_row", "_item", "n_words", "size", "low", F.posexplode(
                  F.slice("shingles", F.col("low") + 1, F.col("high") - F.col("low") + 1)).alias("_i", "h"))
              .join(places.select("_item", "h", "most", "offset"), ["_item", "h"])
              .groupBy("_row", "_item", "n_words", "size").agg(F.array_sort(F.collect_set(F.struct(
                  (F.col("low") + F.col("_i")).alias("at"), "offset", "h", "most"))).alias("shared")))

    key = ["_row", "_item", "n_words", "size", "start"]
    held = F.least("n_words", "size") + F.col("n_words") - 2 * (SHINGLE - 1)
    best = (shared.select("_row", "_item", "n_words", "size", F.explode(F.array_distinct(
                starts(F.col("shared"), F.col("n_words"), F.col("size")))).alias("w"))
            .select("_row", "_item", "n_words", "size", "w.start", F.explode("w.inside").alias("s")).distinct()
            .groupBy(*key, "s.h", "s.most").agg(F.least(F.count("*"), "s.most").alias("both"))
            .groupBy(*key).agg(F.sum("both").alias("both"))
            .withColumn("similarity", F.col("both") / (held - F.col("both"))).where(F.col("similarity") >= SIMILARITY)
            .groupBy("_row", "_item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")))
    window = F.slice("words", 1 - F.col("best.back"), F.col("n_words"))
    return (best.join(items.drop("item_shingles"), "_item").join(rows.select("_row", "doc_id", "_text", "words"), "_row")
            .withColumn("distance", F.bit_count(simhash(window).bitwiseXOR(F.col("item_bits"))))
            .groupBy("_row", "doc_id", "_text", "item_id")
            .agg(F.max(F.struct("best.similarity", "best.back", "n_words", "distance")).alias("best"))
            .select("doc_id", "_text", "item_id", (-F.col("best.back")).alias("start_word"), "best.n_words", "best.distance", "best.similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaked = find_leaks(docs, benchmark).select(F.col("_text").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_leaked"], "left_anti")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(corpus.read(spark, data_dir, "documents"), corpus.read(spark, data_dir, "benchmark")).drop("_text")
