"""The slot table behind clean plays, maintained by merging batches of raw rows.

The slot table keeps the winning raw row of every (station, epoch_s), blank
songs included, so that a later, worse row for the same slot is still
rejected after a blank row won it. Clean plays are the slots whose winner has
a non-blank artist and title. Batches may arrive in any order and any split:
the winner of a slot is a minimum, so merging is order-free and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.functions.calendar import month_label, utc_day
from spinlog.operators.upsert import recover, upsert
from spinlog.plans.cleaning import SLOT, SLOT_ORDER, as_clean, blank_song

SLOT_PARTITIONS = ["station", "month"]
STORED_SLOTS = ("epoch_s bigint, human_date bigint, artist string, title string, all_artists string, "
                "station string, month string")


def slot_rows(raw: DataFrame) -> DataFrame:
    """Raw airplay rows shaped as slot-table rows, with their partition month."""
    rows = raw.select("station", F.col("epoch_s").cast("long").alias("epoch_s"), "human_date",
                      "artist", "title", "all_artists")
    return rows.withColumn("month", month_label(utc_day("epoch_s")))


def merge_into_slots(spark: SparkSession, path: str, raw: DataFrame) -> None:
    """Merge raw airplay rows into the slot table at ``path``."""
    upsert(spark, path, slot_rows(raw), SLOT, SLOT_ORDER, SLOT_PARTITIONS, prefer="lowest",
           size=raw.count())


def read_slots(spark: SparkSession, path: str) -> DataFrame:
    """The slot table; a station such as '007' stays text."""
    recover(spark, path)
    return spark.read.schema(STORED_SLOTS).parquet(path)


def clean_from_slots(slots: DataFrame) -> DataFrame:
    return as_clean(slots.filter(~blank_song(slots)))
