"""How much each station plays: totals, daily and monthly volume, airtime and hourly budgets.

All inputs are clean plays (see ``spinlog.plans.cleaning``). Averages cover
only periods with plays; empty periods are never filled with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.calendar import clock_hour, month_label, week_start, weekday_name
from spinlog.functions.rounding import round_ratio

SONG = ["artist", "title"]


def station_totals(clean: DataFrame) -> DataFrame:
    """Plays and distinct (exact-spelling) songs per station."""
    return clean.groupBy("station").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.struct(*SONG)).alias("songs"))


def daily_play_volume(clean: DataFrame, days_of_month: list[int] | None = None) -> DataFrame:
    """Plays per station per UTC day with plays, optionally only on some days of the month."""
    if days_of_month:
        clean = clean.filter(F.dayofmonth("day").isin(days_of_month))
    return clean.groupBy("station", "day").agg(F.count(F.lit(1)).alias("plays"))


def monthly_play_volume(clean: DataFrame) -> DataFrame:
    """Plays per station per 'yyyy-MM' UTC month with plays."""
    return (clean.groupBy("station", month_label("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("plays")))


def daily_airtime(clean: DataFrame, song_minutes: float = 3.3) -> DataFrame:
    """Mean plays per active day, and that many songs' share of the day's minutes."""
    daily = daily_play_volume(clean)
    avg = F.avg("plays")
    return daily.groupBy("station").agg(
        avg.alias("avg_daily_plays"),
        (avg * F.lit(song_minutes) / F.lit(1440) * F.lit(100)).alias("music_share_pct"))


def _hour_cells(clean: DataFrame, weekday: str) -> DataFrame:
    """Plays per (station, ISO week, clock hour 1-24) on the given UTC weekday."""
    on_day = clean.filter(weekday_name("day") == weekday)
    return (on_day.groupBy("station", week_start("day").alias("week"),
                           clock_hour("epoch_s").alias("clock_hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def hourly_profile(clean: DataFrame, weekday: str = "Monday") -> DataFrame:
    """Mean plays per clock hour of a weekday over weeks with plays, rounded to whole."""
    cells = _hour_cells(clean, weekday)
    return (cells.groupBy("station", "clock_hour")
            .agg(F.sum("plays").alias("_s"), F.count(F.lit(1)).alias("_w"))
            .select("station", "clock_hour",
                    round_ratio(F.col("_s"), F.col("_w")).alias("avg_plays")))


def hour_budget(clean: DataFrame, weekday: str = "Monday", hour: int = 12,
                song_minutes: float = 3.3, host_minutes: int = 5) -> DataFrame:
    """Music and advertising minutes of one weekday hour from its mean play count m.

    music = round(song_minutes * m); advertising = 60 - host_minutes - music
    (negative when music overflows); share = round(song_minutes * m / 60 * 100).
    Rounding is exact on the rational mean, half away from zero.
    """
    tenths = int(round(song_minutes * 10))
    cells = _hour_cells(clean, weekday).filter(F.col("clock_hour") == hour)
    sums = cells.groupBy("station").agg(F.sum("plays").alias("_s"),
                                        F.count(F.lit(1)).alias("_w"))
    music = round_ratio(F.col("_s") * tenths, F.col("_w") * 10)
    return sums.select(
        "station",
        (F.col("_s") / F.col("_w")).alias("mean_plays"),
        music.alias("music_minutes"),
        (F.lit(60 - host_minutes) - music).alias("ad_minutes"),
        round_ratio(F.col("_s") * tenths * 100, F.col("_w") * 600).alias("music_share_pct"))
