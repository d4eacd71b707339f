"""Rotation: how often a station repeats a song within one UTC day.

A (station, song, day) group can never exceed 86,400 clean plays, because a
station has one clean play per second. Windows over that key are therefore
bounded, however skewed stations or songs are. Pair statistics are differences
of running counts instead of a self-join, so no step emits or visits the
quadratic set of play pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.operators.together import together

SONG_DAY = ["station", "artist", "title", "day"]
MAX_GAP_HOURS = 24


def daily_song_plays(clean: DataFrame) -> DataFrame:
    """Plays per (station, exact song, UTC day)."""
    return clean.groupBy(*SONG_DAY).agg(F.count(F.lit(1)).alias("plays"))


def rotation_histogram(daily: DataFrame) -> DataFrame:
    """Song-days per station by their number of plays, with the share of all song-days."""
    hist = (daily.groupBy("station", F.col("plays").alias("plays_per_day"))
            .agg(F.count(F.lit(1)).alias("song_days")))
    totals = hist.groupBy("station").agg(F.sum("song_days").alias("_all"))
    return (hist.join(totals, "station")
            .select("station", "plays_per_day", "song_days",
                    (F.lit(100.0) * F.col("song_days") / F.col("_all")).alias("share_pct")))


def mean_rotation(daily: DataFrame) -> DataFrame:
    """Mean and largest plays of one song in one day, and the number of song-days."""
    return daily.groupBy("station").agg(
        F.avg("plays").alias("mean_plays"), F.max("plays").alias("max_plays"),
        F.count(F.lit(1)).alias("song_days"))


def repeated_plays(clean: DataFrame, scope: str = "station") -> DataFrame:
    """Each clean play whose (station, song, day) group holds two or more plays.

    With ``scope='any'`` a play qualifies when its song was aired two or more
    times that day on any station together (each play is still listed once).
    """
    if scope not in ("station", "any"):
        raise ValueError("scope must be 'station' or 'any'")
    keys = SONG_DAY if scope == "station" else ["artist", "title", "day"]
    w = Window.partitionBy(*keys)
    return (together(clean.select("station", "epoch_s", "day", "artist", "title"), keys, clean.count())
            .withColumn("plays_that_day", F.count(F.lit(1)).over(w))
            .filter(F.col("plays_that_day") >= 2))


def _gap_counts(seconds: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``_by_gap``: element g counts the other plays of the group that lie
    round(|t - t'| / 3600) = g hours away, half away from zero.

    Each element is a difference of running counts up to a shifted time, so a group
    takes time in proportion to its plays. A group has one row per second of a day at most.
    """
    group = Window.partitionBy(*keys)
    order = group.orderBy("epoch_s")

    def until(shift: int) -> F.Column:
        plays = F.sum("_plays").over(order.rangeBetween(Window.unboundedPreceding, shift))
        return F.coalesce(plays, F.lit(0).cast("long"))

    rows = seconds.withColumn("_all", F.sum("_plays").over(group)).filter(F.col("_all") > 1)
    # g hours ahead: 3600 g - 1800 to 3600 g + 1799 seconds; the same behind.
    edges = [3600 * g + 1799 for g in range(MAX_GAP_HOURS)]
    ahead = [until(0), *(until(e) for e in edges), F.col("_all")]
    behind = [until(-1), *(until(-e - 1) for e in edges), F.lit(0).cast("long")]
    counts = [ahead[g + 1] - ahead[g] + behind[g] - behind[g + 1] for g in range(MAX_GAP_HOURS + 1)]
    return rows.withColumn("_by_gap", F.array(*counts))


def pair_gap_histogram(clean: DataFrame, scope: str = "station") -> DataFrame:
    """Ordered same-day play pairs per (station, song, rounded gap in hours).

    With ``scope='any'`` the other play may be on any station; the station is that of
    the first play of the ordered pair. Plays in the same second make no pair.
    """
    if scope not in ("station", "any"):
        raise ValueError("scope must be 'station' or 'any'")
    keys = SONG_DAY if scope == "station" else ["artist", "title", "day"]
    if scope == "station":
        seconds = clean.select(*keys, "epoch_s", F.lit(1).alias("_plays"), F.array("station").alias("_stations"))
    else:
        # One row per second, whatever the number of stations, keeps hot songs small.
        seconds = clean.groupBy(*keys, "epoch_s").agg(
            F.count(F.lit(1)).alias("_plays"), F.collect_list("station").alias("_stations"))
    gaps = _gap_counts(together(seconds, keys, clean.count()), keys).select(
        F.explode("_stations").alias("station"), "artist", "title", "_by_gap")
    gaps = gaps.select("station", "artist", "title", F.posexplode("_by_gap").alias("gap_hours", "pairs"))
    return (gaps.filter(F.col("pairs") > 0)
            .groupBy("station", "artist", "title", F.col("gap_hours").cast("long").alias("gap_hours"))
            .agg(F.sum("pairs").alias("pairs")))


def mean_pair_gap(histogram: DataFrame) -> DataFrame:
    """Mean rounded gap over all ordered pairs, per station."""
    return (histogram.groupBy("station")
            .agg(F.sum(F.col("gap_hours") * F.col("pairs")).alias("_g"),
                 F.sum("pairs").alias("pairs"))
            .select("station", (F.col("_g") / F.col("pairs")).alias("mean_gap_hours"), "pairs"))


def repeat_gaps(clean: DataFrame) -> DataFrame:
    """Seconds between consecutive same-day plays of a song on a station."""
    order = Window.partitionBy(*SONG_DAY).orderBy("epoch_s")
    return (together(clean.select(*SONG_DAY, "epoch_s"), SONG_DAY, clean.count())
            .withColumn("gap_s", F.col("epoch_s") - F.lag("epoch_s").over(order))
            .filter(F.col("gap_s").isNotNull()))


def min_repeat_gap(clean: DataFrame) -> DataFrame:
    """Shortest and mean wait before a song repeats, per station."""
    return repeat_gaps(clean).groupBy("station").agg(
        F.min("gap_s").alias("min_gap_s"),
        (F.avg("gap_s") / 3600).alias("mean_gap_hours"),
        F.count(F.lit(1)).alias("repeats"))


def approx_repeat_gap_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: the exact number of repeat gaps and approximate median and 90th percentile.

    ``percentile_approx`` merges per-partition sketches, so no station's gaps
    are gathered in one place; rank error is at most count / ``accuracy``.
    """
    q = F.percentile_approx("gap_s", [0.5, 0.9], accuracy)
    return (repeat_gaps(clean).groupBy("station")
            .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
            .select("station", "gaps", F.col("_q")[0].cast("long").alias("p50_gap_s"),
                    F.col("_q")[1].cast("long").alias("p90_gap_s")))
