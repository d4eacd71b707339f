"""Labelled examples parsed from raw CSV lines, and a partition-independent seeded split.

Lines are parsed with built-in string functions: header lines are dropped
wherever they occur (also mid-file), and malformed lines are set apart for a
quarantine table instead of failing the job or silently becoming nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.operators.dedupe import keep_first

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"
CLICK_FIELDS = 52
CLICK_FLAGS = range(40, 50)
PHISHING_HEADER = "having_IP_Address"


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def without_file_headers(lines: DataFrame) -> DataFrame:
    """Drop every line equal to the first line of its file, wherever it occurs.

    The first line per file comes from an aggregate (one row per file), which
    is broadcast back.
    """
    heads = keep_first(lines.select("file", "line_id", "line"), ["file"], ["line_id"]) \
        .select("file", F.col("line").alias("_header"))
    return (lines.join(F.broadcast(heads), "file", "left")
            .filter(F.col("_header").isNull() | (F.col("line") != F.col("_header")))
            .drop("_header"))


def _click_valid(fields: Column) -> Column:
    numbers = F.slice(fields, 3, CLICK_FIELDS - 2)
    return ((F.size(fields) == CLICK_FIELDS)
            & F.get(fields, 1).isin("0", "1")
            & F.forall(numbers, lambda x: x.rlike(DECIMAL)))


def click_examples(lines: DataFrame) -> DataFrame:
    """Valid click lines as (line_id, file, event_ref, label, features[50]).

    Parsed values are null unless the line is valid, so no later predicate the
    optimizer moves ahead of the validity filter can see a half-parsed line.
    """
    rows = without_file_headers(lines).withColumn("_f", _fields(F.col("line")))
    ok = _click_valid(F.col("_f"))
    parsed = rows.select(
        "line_id", "file", ok.alias("_ok"),
        F.when(ok, F.get(F.col("_f"), 0)).alias("event_ref"),
        F.when(ok, F.get(F.col("_f"), 1).try_cast("double")).alias("label"),
        F.when(ok, F.transform(F.slice(F.col("_f"), 3, CLICK_FIELDS - 2),
                               lambda x: x.try_cast("double"))).alias("features"))
    return parsed.filter("_ok").drop("_ok")


def malformed_click_lines(lines: DataFrame) -> DataFrame:
    """Non-header click lines that fail validation, kept whole for review."""
    rows = without_file_headers(lines).withColumn("_f", _fields(F.col("line")))
    return rows.filter(~_click_valid(F.col("_f"))).select("line_id", "file", "line")


def _phishing_rows(lines: DataFrame) -> DataFrame:
    return (lines.filter(~F.col("line").startswith(PHISHING_HEADER))
            .withColumn("_f", _fields(F.col("line"))))


def _phishing_valid(fields: Column) -> Column:
    return (F.size(fields) >= 2) & F.forall(fields, lambda x: x.rlike(INTEGER))


def phishing_examples(lines: DataFrame) -> DataFrame:
    """Phishing lines as (line_id, label 1.0 when the last value is 1 else 0.0, features)."""
    rows = _phishing_rows(lines)
    ok = _phishing_valid(F.col("_f"))
    n = F.size("_f")
    parsed = rows.select(
        "line_id", ok.alias("_ok"),
        F.when(ok, F.when(F.element_at("_f", -1).try_cast("int") == 1, 1.0).otherwise(0.0))
        .alias("label"),
        F.when(ok, F.transform(F.slice("_f", 1, n - 1), lambda x: x.try_cast("double")))
        .alias("features"))
    return parsed.filter("_ok").drop("_ok")


def malformed_phishing_lines(lines: DataFrame) -> DataFrame:
    return _phishing_rows(lines).filter(~_phishing_valid(F.col("_f"))).select("line_id", "line")


def seeded_unit(row_id: Column, seed: int) -> Column:
    """u in [0, 1): first 8 hex digits of md5('<seed>:<id>') over 2^32.

    It depends only on the seed and the row id, never on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)


def seeded_split(examples: DataFrame, seed: int = 42, train_fraction: float = 0.7) -> DataFrame:
    u = seeded_unit(F.col("line_id"), seed)
    return examples.select("line_id", u.alias("u"), (u < train_fraction).alias("in_train"))
