"""Charts: ranked plays per artist and per song, top-k charts and their monthly trends.

A song is (artist, title) spelled exactly. Ranking ties go to the lower
artist, then the lower title, in code-point order, so every rank is unique.
Charts hold at most k rows per station; whether such a chart is broadcast is left
to Spark, which knows its size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.calendar import month_label, week_start
from spinlog.operators.prefix import row_number_within
from spinlog.operators.topk import top_k

SONG = ["artist", "title"]
def _song_order():
    return [F.col("plays").desc(), F.col("artist").asc(), F.col("title").asc()]


def song_plays(clean: DataFrame) -> DataFrame:
    return clean.groupBy("station", *SONG).agg(F.count(F.lit(1)).alias("plays"))


def artist_ranking(clean: DataFrame) -> DataFrame:
    """Plays per (station, artist), ranked by plays then artist.

    The ranking is distributed: a station's artists are spread over several
    range partitions instead of being sorted in one task.
    """
    plays = clean.groupBy("station", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return row_number_within(plays, ["station"], [F.col("plays").desc(), F.col("artist").asc()]) \
        .select("station", "artist", "plays", "rank")


def song_ranking(clean: DataFrame) -> DataFrame:
    """Plays per (station, song), ranked by plays, artist, title (distributed ranking)."""
    return row_number_within(song_plays(clean), ["station"], _song_order()) \
        .select("station", "artist", "title", "plays", "rank")


def top_songs(clean: DataFrame, k: int = 200) -> DataFrame:
    """Each station's k most played songs: station, rank, artist, title, plays."""
    return top_k(song_plays(clean), ["station"], _song_order(), k) \
        .select("station", "rank", "artist", "title", "plays")


def _epoch_of(day: str) -> int:
    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * 86400


def in_days(clean: DataFrame, start: str, end: str) -> DataFrame:
    """Plays whose UTC day lies in [start, end]; the range reaches the Parquet scan."""
    lo, hi = _epoch_of(start), _epoch_of(end) + 86400
    return clean.filter((F.col("epoch_s") >= lo) & (F.col("epoch_s") < hi))


def seasonal_top_songs(clean: DataFrame, start: str = "2016-07-01", end: str = "2016-08-31",
                       k: int = 10) -> DataFrame:
    """Each station's top k songs counting only plays between two dates."""
    return top_songs(in_days(clean, start, end), k)


def chart_trend(clean: DataFrame, chart: DataFrame) -> DataFrame:
    """Monthly plays over the whole log of each charted song on its own station.

    The chart is far smaller than the log, so Spark drops plays of uncharted songs early.
    """
    keys = chart.select("station", *SONG, F.col("rank").alias("chart_rank"))
    charted = clean.join(keys, ["station", *SONG], "inner")
    return (charted.groupBy("station", "chart_rank", *SONG, month_label("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("plays")))


def shared_hits(chart: DataFrame) -> DataFrame:
    """Songs in the charts of two stations, one row per unordered station pair."""
    a = chart.select(F.col("station").alias("station_a"), *SONG, F.col("rank").alias("rank_a"))
    b = chart.select(F.col("station").alias("station_b"), *SONG, F.col("rank").alias("rank_b"))
    return (a.join(b, SONG).filter(F.col("station_a") < F.col("station_b"))
            .select("station_a", "station_b", *SONG, "rank_a", "rank_b"))


def shared_artist_trend(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """Monthly plays on all stations of every song by an artist found in ``hits``."""
    artists = hits.select("artist").distinct()
    plays = clean.join(artists, "artist", "left_semi")
    return (plays.groupBy(*SONG, month_label("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("plays")))


def heavy_artists(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Artists with at least ``share`` of all plays, with their play counts.

    Counts are exact: a grouped count with map-side combining is one pass over
    the plays, and the total comes from a scalar subquery over the (far
    smaller) per-artist counts, which Spark computes from the same exchange.
    """
    counts = clean.groupBy("artist").agg(F.count(F.lit(1)).alias("approx_plays"))
    total = counts.agg(F.sum("approx_plays"))
    return counts.filter(F.col("approx_plays") >= F.lit(share) * total.scalar())


def artist_rotation_share(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per station and month: plays, distinct artists, and the share of plays taken
    by the k most played artists (ties to the lower artist), a measure of how
    concentrated a station's playlist is."""
    monthly = (clean.groupBy("station", month_label("day").alias("month"), "artist")
               .agg(F.count(F.lit(1)).alias("plays")))
    totals = monthly.groupBy("station", "month").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("artists"))
    top = (top_k(monthly, ["station", "month"], [F.col("plays").desc(), F.col("artist").asc()], k)
           .groupBy("station", "month").agg(F.sum("plays").alias("top_artist_plays")))
    return (totals.join(top, ["station", "month"])
            .select("station", "month", "plays", "artists", "top_artist_plays",
                    (F.lit(100.0) * F.col("top_artist_plays") / F.col("plays")).alias("top_share_pct")))


def weekly_chart(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each station's top k songs per UTC week, with last week's rank, best rank and weeks charted.

    History windows run over charts only, at most k rows per station and week.
    """
    plays = clean.groupBy("station", week_start("day").alias("week"), *SONG).agg(F.count(F.lit(1)).alias("plays"))
    charted = top_k(plays, ["station", "week"], _song_order(), k)
    history = Window.partitionBy("station", *SONG).orderBy("week")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week").over(history) == F.date_sub("week", 7)
    return charted.select(
        "station", "week", F.col("rank"), *SONG, "plays",
        F.when(week_before, F.lag("rank").over(history)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"), F.count(F.lit(1)).over(so_far).alias("weeks_charted"))


def month_number(day: str) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def charts_to_date(clean: DataFrame, k: int = 200) -> DataFrame:
    """For every month up to the log's last, each station's top k songs by all plays until its end.

    Columns: station, month_number, artist, title. A song that isn't played in a month
    can only fall, so it is in that month's chart only if it was among the best k when it was
    last played. Just those songs are carried into the months that follow.
    """
    monthly = clean.groupBy("station", *SONG, month_number("day").alias("month_number")).agg(F.count(F.lit(1)).alias("_n"))
    history = Window.partitionBy("station", *SONG).orderBy("month_number")
    standing = monthly.select("station", *SONG, "month_number", F.sum("_n").over(history).alias("plays"),
                              F.lead("month_number").over(history).alias("_next"))
    best = top_k(standing, ["station", "month_number"], _song_order(), k).drop("rank")
    until = F.coalesce(F.col("_next") - 1, clean.agg(F.max(month_number("day"))).scalar())
    carried = best.select("station", *SONG, "plays", F.explode(F.sequence("month_number", until)).alias("month_number"))
    return top_k(carried, ["station", "month_number"], _song_order(), k).select("station", "month_number", *SONG)
