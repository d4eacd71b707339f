"""Novelty: when each song first aired on each station, and how many songs are new per period.

First airings are found over the whole log before any period filter, so a
song first aired before a cut-off never counts as new after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.calendar import month_label, utc_day, utc_hour, weekday_name

SONG = ["station", "artist", "title"]


def first_plays(clean: DataFrame) -> DataFrame:
    """First airing second and UTC day of each (station, exact song)."""
    return (clean.groupBy(*SONG).agg(F.min("epoch_s").alias("first_epoch_s"))
            .withColumn("first_day", utc_day("first_epoch_s")))


def new_songs_by_day(first: DataFrame) -> DataFrame:
    return (first.groupBy("station", F.col("first_day").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_songs")))


def new_songs_by_month(first: DataFrame) -> DataFrame:
    return (first.groupBy("station", month_label("first_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_songs")))


def mean_new_songs(first: DataFrame, after: str = "2016-04") -> DataFrame:
    """Mean monthly first airings over months strictly after ``after`` ('yyyy-MM')."""
    monthly = new_songs_by_month(first).filter(F.col("month") > after)
    return monthly.groupBy("station").agg(
        F.avg("new_songs").alias("avg_monthly_new_songs"),
        F.count(F.lit(1)).alias("months"))


def new_songs_by_weekday(first: DataFrame) -> DataFrame:
    return (first.groupBy("station", weekday_name("first_day").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("new_songs")))


def new_songs_by_hour(first: DataFrame) -> DataFrame:
    return (first.groupBy("station", utc_hour("first_epoch_s").alias("hour"))
            .agg(F.count(F.lit(1)).alias("new_songs")))


def plays_by_slot(clean: DataFrame, slot: str = "weekday") -> DataFrame:
    """Distinct (song, airing second) per station and weekday or hour: every play
    counts, not only first airings (the older report's notion of "new songs" by slot)."""
    key = weekday_name("day").alias("weekday") if slot == "weekday" \
        else utc_hour("epoch_s").alias("hour")
    return (clean.select("station", "artist", "title", "epoch_s", "day").distinct()
            .groupBy("station", key).agg(F.count(F.lit(1)).alias("new_songs")))


def song_lifecycle(clean: DataFrame) -> DataFrame:
    """Per (station, song): first and last day, plays, active days and busiest month.

    One aggregation of the plays by (station, song, month) feeds everything:
    days of different months never coincide, so active days add up across
    months, and the busiest month is the smallest (-plays, month) pair.
    """
    monthly = clean.groupBy(*SONG, month_label("day").alias("month")).agg(
        F.count(F.lit(1)).alias("_plays"), F.count_distinct("day").alias("_days"),
        F.min("day").alias("_first"), F.max("day").alias("_last"))
    peak = F.min(F.struct((-F.col("_plays")).alias("neg"), F.col("month"), F.col("_plays")))
    return (monthly.groupBy(*SONG).agg(
        F.min("_first").alias("first_day"), F.max("_last").alias("last_day"),
        F.sum("_plays").alias("plays"), F.sum("_days").alias("active_days"), peak.alias("_peak"))
        .select(*SONG, "first_day", "last_day", "plays", "active_days",
                F.col("_peak.month").alias("peak_month"), F.col("_peak._plays").alias("peak_plays")))


def station_song_lead(clean: DataFrame, after: str = "2016-04") -> DataFrame:
    """Per station, over songs that others aired too: how many it aired first, and its mean delay in days.

    Songs compare by lower-cased artist and title. Those first aired anywhere up to the
    month ``after`` are left out, since they may be older than the log. A tie counts as
    first for every tied station.
    """
    debuts = (clean.groupBy("station", F.lower("artist").alias("_artist"), F.lower("title").alias("_title"))
              .agg(F.min("epoch_s").alias("_debut")))
    # A song's list holds at most one entry per station.
    songs = (debuts.groupBy("_artist", "_title")
             .agg(F.collect_list(F.struct("station", "_debut")).alias("_on"), F.min("_debut").alias("_first"))
             .filter((F.size("_on") >= 2) & (month_label(utc_day("_first")) > after)))
    aired = songs.select(F.inline("_on"), "_first")
    return aired.groupBy("station").agg(
        F.count(F.lit(1)).alias("shared_songs"), F.count_if(F.col("_debut") == F.col("_first")).alias("led"),
        F.avg((F.col("_debut") - F.col("_first")) / 86400).alias("mean_lag_days"))
