"""Jobs that maintain tables from streams over the raw logs.

Each job keeps its tables and stream checkpoints in its own folder under the
session's shared checkpoint directory; running it again resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators.stages import exclusive
from spinlog.plans.cleaning import CLEAN_COLUMNS
from spinlog.streaming import plays
from spinlog.workspace import table_path


def _run(spark, data_dir, name, maintain) -> DataFrame:
    root = table_path(spark, data_dir, name)
    with exclusive(root):
        return maintain(spark, data_dir, root)


def streaming_clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "stream_clean_plays", plays.maintain_clean_plays) \
        .select(*CLEAN_COLUMNS)


def streaming_hourly_station_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "stream_hourly", plays.maintain_hourly_station_plays)


def streaming_first_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "stream_first_airings", plays.maintain_first_airings)


def streaming_note_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "stream_note_words", plays.maintain_note_word_counts)
