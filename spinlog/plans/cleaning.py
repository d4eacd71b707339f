"""From the raw scraped airplay log to clean plays, and the log's quality checks.

A scrape can list a play twice (an exact repeat, or the same play re-listed on
a later page) and can stamp two different songs with one second. Clean plays
keep exactly one row per (station, epoch_s): the earliest scrape
(lowest ``human_date``), then the lowest artist, then the lowest title, nulls
first. A winning row with a null or blank artist or title leaves the slot
empty; those rows go to a quarantine table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.calendar import hour_label, month_label, timestamp_of, utc_day
from spinlog.functions.text import is_blank
from spinlog.operators.dedupe import keep_first
from spinlog.operators.together import together

SLOT = ["station", "epoch_s"]
SLOT_ORDER = ["human_date", "artist", "title"]
#: The stored clean play table lies in one folder per station and month.
STORED_BY = ["station", "month"]
STORED_SLOT = ["station", "slot_s"]
#: Declared for reading the stored table back, so that a station such as '007' stays text.
STORED = ("station string, slot_s bigint, epoch_s bigint, human_date bigint, artist string, title string, "
          "all_artists string, month string")
CLEAN_COLUMNS = ["station", "epoch_s", "aired_at", "day", "human_date", "artist", "title",
                 "all_artists"]


def slot_winners(airplays: DataFrame) -> DataFrame:
    """The winning raw row of every (station, epoch_s) slot, blank songs included."""
    rows = airplays.select(F.col("station"), F.col("epoch_s").cast("long").alias("epoch_s"),
                           "human_date", "artist", "title", "all_artists")
    return keep_first(rows, SLOT, SLOT_ORDER)


def blank_song(df: DataFrame):
    return is_blank(F.col("artist")) | is_blank(F.col("title"))


def as_clean(winners: DataFrame) -> DataFrame:
    """Shape slot winners as clean-play rows (no filtering)."""
    return winners.select(
        "station", F.col("epoch_s").cast("long").alias("epoch_s"),
        timestamp_of("epoch_s").alias("aired_at"), utc_day("epoch_s").alias("day"),
        "human_date", "artist", "title", "all_artists")


def stored_rows(airplays: DataFrame) -> DataFrame:
    """Raw rows as the clean play table stores them; what follows from the airing second is left out.

    Blank songs are stored too, since a later, worse row for a slot must still lose to
    the blank row that won it. They keep their slot, but have no ``epoch_s``.
    """
    second = F.col("epoch_s").cast("long")
    return airplays.select("station", second.alias("slot_s"), F.when(~blank_song(airplays), second).alias("epoch_s"),
                           "human_date", "artist", "title", "all_artists", month_label(utc_day("epoch_s")).alias("month"))


def stored_plays(stored: DataFrame) -> DataFrame:
    """The clean plays among stored rows."""
    return as_clean(stored.filter(F.col("epoch_s").isNotNull()))


def stored_blanks(stored: DataFrame) -> DataFrame:
    """The slots among stored rows that a blank song won."""
    return as_clean(stored.filter(F.col("epoch_s").isNull()).withColumn("epoch_s", F.col("slot_s")))


def clean_plays(airplays: DataFrame) -> DataFrame:
    """One clean play per (station, epoch_s); empty slots are dropped."""
    winners = slot_winners(airplays)
    return as_clean(winners.filter(~blank_song(winners)))


def quarantined_plays(airplays: DataFrame) -> DataFrame:
    """Slot winners dropped because their artist or title is null or blank."""
    winners = slot_winners(airplays)
    return as_clean(winners.filter(blank_song(winners)))


def timestamp_collisions(airplays: DataFrame) -> DataFrame:
    """Every raw row whose (station, epoch_s) occurs in two or more rows, with the slot size.

    Slot sizes are counted by an aggregate and joined back, so a crowded slot
    is pre-aggregated instead of being gathered by a window.
    """
    sizes = (airplays.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("slot_rows"))
             .filter(F.col("slot_rows") > 1))
    return airplays.join(sizes, SLOT, "inner").select(*airplays.columns, "slot_rows")


def day_timeline(airplays: DataFrame, day: str) -> DataFrame:
    """For one UTC date, raw rows per (station, epoch_s) with a 'yyyy-MM-dd HH' label.

    The date becomes an epoch range, which Parquet can use to skip row groups.
    """
    lo = F.unix_date(F.to_date(F.lit(day))).cast("long") * 86400
    rows = airplays.filter((F.col("epoch_s") >= lo) & (F.col("epoch_s") < lo + 86400))
    return (rows.groupBy("station", F.col("epoch_s").cast("long").alias("epoch_s"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("station", "epoch_s", hour_label("epoch_s", " ").alias("hour_label"), "rows"))


def play_quality_report(airplays: DataFrame) -> DataFrame:
    """Per (station, UTC month) counts of the raw log's defects and of kept plays.

    One chain of groupings: equal rows, then slots, then months. Rows are moved once, to
    their slot; equal rows and slots are then grouped where they are.
    """
    a = airplays.withColumn("_month", month_label(utc_day("epoch_s")))
    a = a.filter(F.col("station").isNotNull() & F.col("_month").isNotNull())
    a = together(a, SLOT, airplays.count())
    distinct = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_n"))
    late = F.floor(F.col("human_date") / 1000) > F.col("epoch_s").cast("long") + 86400
    song = F.struct("artist", "title")
    slots = distinct.groupBy("station", "_month", "epoch_s").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        # A struct is never null, so songs with null parts are compared like others.
        (F.min(song) != F.max(song)).alias("_conflict"),
        F.sum(F.when(blank_song(distinct), F.col("_n")).otherwise(0)).alias("blank_songs"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late_rows"),
        F.min(F.struct(*SLOT_ORDER)).alias("_winner"))
    kept = ~(is_blank(F.col("_winner.artist")) | is_blank(F.col("_winner.title")))
    return slots.groupBy("station", F.col("_month").alias("month")).agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("_distinct_rows")).alias("exact_repeats"),
        (F.sum("rows") - F.count(F.lit(1))).alias("slot_collisions"),
        F.count_if("_conflict").alias("conflicting_slots"),
        F.sum("blank_songs").alias("blank_songs"), F.sum("late_rows").alias("late_rows"),
        F.count_if(kept).alias("kept_plays"))
