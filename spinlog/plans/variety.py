"""Variety: how many distinct songs a station airs per day and per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.calendar import month_label, utc_hour, weekday_name
from spinlog.functions.rounding import round_ratio

def _song():
    return F.struct("artist", "title")


def daily_variety(clean: DataFrame, days_of_month: Sequence[int] | None = None) -> DataFrame:
    """Distinct exact songs per station per UTC day with plays, on chosen days of the month if given."""
    if days_of_month is not None:
        clean = clean.filter(F.day("day").isin(list(days_of_month)))
    return clean.groupBy("station", "day").agg(F.count_distinct(_song()).alias("songs"))


def monthly_variety(clean: DataFrame) -> DataFrame:
    """Distinct exact songs per station per 'yyyy-MM' month with plays."""
    return (clean.groupBy("station", month_label("day").alias("month"))
            .agg(F.count_distinct(_song()).alias("songs")))


def mean_variety(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Mean daily songs (rounded to whole) and mean monthly songs, per station."""
    d = daily.groupBy("station").agg(
        round_ratio(F.sum("songs"), F.count(F.lit(1))).alias("avg_daily_songs"))
    m = monthly.groupBy("station").agg(F.avg("songs").alias("avg_monthly_songs"))
    return d.join(m, "station", "full")


def approx_station_variety(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct songs per station and month, and overall.

    One pass computes both grains: each play is counted under its month and
    under 'all'. With rsd = 0.01 the estimate is within 5% far beyond five
    standard deviations.
    """
    song = F.concat_ws("\u0000", "artist", "title")
    both = clean.select("station", song.alias("_song"),
                        F.explode(F.array(month_label("day"), F.lit("all"))).alias("month"))
    return (both.groupBy("station", "month")
            .agg(F.greatest(F.approx_count_distinct("_song", rsd), F.lit(1)).cast("long")
                 .alias("approx_songs")))


def daypart_profile(clean: DataFrame) -> DataFrame:
    """Plays and distinct exact songs per station, weekday and quarter of the UTC day."""
    parts = F.array(*map(F.lit, ("night", "morning", "midday", "evening")))
    daypart = F.get(parts, F.floor(utc_hour("epoch_s") / 6).cast("int"))
    songs = (clean.groupBy("station", weekday_name("day").alias("weekday"), daypart.alias("daypart"), "artist", "title")
             .agg(F.count(F.lit(1)).alias("_n")))
    return songs.groupBy("station", "weekday", "daypart").agg(
        F.sum("_n").alias("plays"), F.count(F.lit(1)).alias("songs"))
