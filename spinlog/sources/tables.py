"""Declared schemas of the raw input tables and a strict reader.

Reading with a declared schema means a renamed or retyped upstream column
fails the job at planning time instead of silently producing nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("utc_offset_min", T.IntegerType()),
    T.StructField("transmitters", T.IntegerType()),
    T.StructField("launched", T.DateType()),
    T.StructField("caps_log", T.BooleanType()),
])

AIRPLAYS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("epoch_s", T.IntegerType()),
    T.StructField("human_date", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("artist", T.StringType()),
    T.StructField("all_artists", T.StringType()),
    T.StructField("title", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("search_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FEATURE_RESPONSES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ARTIST_RESPONSES = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CLICK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

PHISHING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

NOTES_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("note_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "stations": STATIONS,
    "airplays": AIRPLAYS,
    "search_responses": SEARCH_RESPONSES,
    "feature_responses": FEATURE_RESPONSES,
    "artist_responses": ARTIST_RESPONSES,
    "click_lines": CLICK_LINES,
    "phishing_lines": PHISHING_LINES,
    "notes_lines": NOTES_LINES,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read some files of table ``name`` and check them against its declared schema.

    Only a Parquet footer is read to check the schema; the scan itself stays
    lazy, so later filters and projections still reach the Parquet reader.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(*paths)
    check_schema(df.schema, declared, paths[0])
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and check it against its declared schema."""
    return read_files(spark, name, [table_file(data_dir, name)])
