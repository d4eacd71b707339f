"""Show-note text: normalised lines, tokens, word counts and line statistics.

Normalisation and splitting are built-in string expressions, so they run in
the JVM inside whole-stage code generation; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.text import normalize, raw_tokens, words
from spinlog.operators.prefix import running_total_before
from spinlog.operators.topk import top_k

#: Ranks of one token that are listed by one row.
RANK_BLOCK = 10_000


def _word_order():
    return [F.col("occurrences").desc(), F.col("word").asc()]


def normalize_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", normalize(F.col("line")).alias("normalized"))


def tokenize_lines(normalized: DataFrame) -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return normalized.select("line_id", F.posexplode(words(F.col("normalized")))
                             .alias("position", "token"))


def line_stats(lines: DataFrame) -> DataFrame:
    """All lines, exactly empty lines, and non-empty lines of only spaces and tabs."""
    line = F.col("line")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(line == "").alias("empty_lines"),
        F.count_if((line != "") & line.rlike("^[ \\t]+$")).alias("blank_lines"))


def word_count(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))


def top_words(lines: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent normalised words, ties to the lower word."""
    counts = word_count(tokenize_lines(normalize_lines(lines)))
    ranked = top_k(counts.withColumn("_all", F.lit(1)), ["_all"], _word_order(), k)
    return ranked.select("rank", "word", "occurrences")


def station_top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each station's k most frequent normalised words."""
    toks = lines.select("station", F.explode(words(normalize(F.col("line")))).alias("word"))
    counts = toks.groupBy("station", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, ["station"], _word_order(), k).select("station", "rank", "word",
                                                            "occurrences")


def first_words(lines: DataFrame) -> DataFrame:
    """The n smallest raw tokens in code-point order, n being the number of lines.

    Equal tokens take consecutive ranks, so a token's ranks follow from how
    many tokens sort before it. Tokens are first counted per distinct value;
    ranks come from a running total over those counts, and each value is
    expanded back into its ranks up to n. Only distinct tokens are ordered,
    never the full token list.
    """
    limit = lines.agg(F.count(F.lit(1))).scalar()
    toks = lines.select(F.explode(raw_tokens(F.col("line"))).alias("token"))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("_c"))
    starts = running_total_before(counts, "token", "_c", "_before")
    wanted = starts.filter(F.col("_before") < limit)
    last = F.least(F.col("_before") + F.col("_c"), limit)
    # A frequent token's ranks are dealt out in blocks, so no row or task holds all of them.
    blocks = wanted.select("token", last.alias("_last"), F.explode(
        F.sequence(F.col("_before") + 1, last, F.lit(RANK_BLOCK).cast("long"))).alias("_from")).repartition("_from")
    until = F.least(F.col("_last"), F.col("_from") + RANK_BLOCK - 1)
    return blocks.select(F.explode(F.sequence("_from", until)).alias("rank"), "token")
