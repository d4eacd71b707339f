"""Profiles of enriched chart tracks: popularity, feature buckets, extremes, durations, genres.

Inputs are enriched tracks (``spinlog.plans.catalogue.enrich_tracks``), one row
per charted entry, so a track charted on two stations counts on each.
Percentages and rounded means of counts are rounded exactly, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.functions.rounding import round_ratio
from spinlog.operators.topk import top_k
from spinlog.sources.responses import AUDIO_FEATURES

# Features bucketed to tens (percent to 2 digits) and to tenths (percent to 1 digit).
TENS_FEATURES = ["popularity", "tempo"]
TENTHS_FEATURES = ["danceability", "valence", "energy"]
HIP_HOP_PATTERNS = ["rap", "hip", "hop"]


def _station_tracks(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("station").agg(F.count(F.lit(1)).alias("station_tracks"))


def artist_popularity(tracks: DataFrame) -> DataFrame:
    return (tracks.groupBy("station", "artist_name", "popularity")
            .agg(F.count(F.lit(1)).alias("tracks")))


def feature_distribution(tracks: DataFrame) -> DataFrame:
    """Share of each station's tracks per bucket of five features; null values form a bucket."""
    cells = []
    for f in TENS_FEATURES:
        bucket = F.round(F.col(f).cast("double") / 10) * 10
        cells.append(F.struct(F.lit(f).alias("feature"), bucket.alias("bucket"),
                              F.lit(2).alias("digits")))
    for f in TENTHS_FEATURES:
        bucket = F.round(F.col(f) * 10) / 10
        cells.append(F.struct(F.lit(f).alias("feature"), bucket.alias("bucket"),
                              F.lit(1).alias("digits")))
    long = tracks.select("station", F.explode(F.array(*cells)).alias("_c")).select(
        "station", "_c.feature", "_c.bucket", "_c.digits")
    counts = long.groupBy("station", "feature", "bucket", "digits").agg(
        F.count(F.lit(1)).alias("tracks"))
    out = counts.join(_station_tracks(tracks), "station")
    num = F.col("tracks") * 100
    pct = F.when(F.col("digits") == 2, round_ratio(num, F.col("station_tracks"), 2)) \
        .otherwise(round_ratio(num, F.col("station_tracks"), 1))
    return out.select("station", "feature", "bucket", "tracks", "station_tracks", pct.alias("pct"))


def track_summary(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("station").agg(
        F.count(F.lit(1)).alias("tracks"),
        round_ratio(F.sum("popularity"), F.count("popularity"), 1).alias("avg_popularity"))


def _extremes(rows: DataFrame, label: str, value: str, k: int,
              directions: tuple[str, str]) -> DataFrame:
    """Top k rows per (label, direction); the first direction takes the highest values."""
    high, low = directions
    both = rows.select("*", F.explode(F.array(
        F.struct(F.lit(high).alias("direction"), (-F.col(value)).alias("_key")),
        F.struct(F.lit(low).alias("direction"), F.col(value).alias("_key")))).alias("_d"))
    both = both.select("*", "_d.direction", "_d._key").drop("_d")
    return top_k(both, [label, "direction"], ["_key", "station", "chart_rank"], k)


def feature_extremes(tracks: DataFrame, k: int = 50) -> DataFrame:
    """The k highest and lowest tracks across stations for each audio feature."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in AUDIO_FEATURES])
    long = (tracks.select("station", "chart_rank", "artist_name", "track_name",
                          F.explode(cells).alias("_c"))
            .select("station", "chart_rank", "artist_name", "track_name", "_c.feature",
                    "_c.value")
            .filter(F.col("value").isNotNull()))
    ranked = _extremes(long, "feature", "value", k, ("highest", "lowest"))
    return ranked.select("feature", "direction", "rank", "station", "chart_rank", "artist_name",
                         "track_name", "value")


def duration_extremes(tracks: DataFrame, k: int = 50) -> DataFrame:
    """The k longest and shortest tracks, with minutes to one digit."""
    rows = (tracks.filter(F.col("duration_ms").isNotNull())
            .select("station", "chart_rank", "artist_name", "track_name", "duration_ms",
                    F.lit("duration").alias("_what")))
    ranked = _extremes(rows, "_what", "duration_ms", k, ("longest", "shortest"))
    return ranked.select("direction", "rank", "station", "chart_rank", "artist_name",
                         "track_name", "duration_ms",
                         round_ratio(F.col("duration_ms"), F.lit(60000), 1).alias("minutes"))


def duration_distribution(tracks: DataFrame, below_minutes: int = 9) -> DataFrame:
    """Share of a station's tracks per (whole minute, seconds to the nearest 10).

    Tracks whose rounded length reaches ``below_minutes`` are left out of the
    cells but still count in the station total; seconds can round up to 60.
    """
    d = F.col("duration_ms")
    cells = tracks.filter(round_ratio(d, F.lit(60000)) < below_minutes).select(
        "station", F.floor(d / 60000).cast("long").alias("minute"),
        (round_ratio(F.pmod(d, F.lit(60000)), F.lit(10000)) * 10).cast("long").alias("seconds"))
    counts = cells.groupBy("station", "minute", "seconds").agg(F.count(F.lit(1)).alias("tracks"))
    return (counts.join(_station_tracks(tracks), "station")
            .select("station", "minute", "seconds", "tracks", "station_tracks",
                    round_ratio(F.col("tracks") * 100, F.col("station_tracks"), 2).alias("pct")))


def mean_duration(tracks: DataFrame) -> DataFrame:
    """True mean length in minutes, and the long-standing report formula, which adds
    the rounded tenths of the seconds part to minutes that already include it."""
    d = F.col("duration_ms")
    rows = tracks.filter(d.isNotNull())
    minutes = d / 60000
    tenths = round_ratio(F.pmod(d, F.lit(60000)), F.lit(10000)) / 10
    return rows.groupBy("station").agg(
        F.avg(minutes).alias("mean_minutes"),
        F.avg(minutes + tenths).alias("report_minutes"),
        F.count(F.lit(1)).alias("tracks"))


def feature_mean(tracks: DataFrame) -> DataFrame:
    """Per station and feature: mean of the distinct occupied 0.1 buckets, and the track mean.

    The bucket mean is rounded to 2 digits for danceability and valence, and
    left unrounded for energy.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                      for f in TENTHS_FEATURES])
    long = (tracks.select("station", F.explode(cells).alias("_c"))
            .select("station", "_c.feature", "_c.value").filter(F.col("value").isNotNull()))
    tenth = F.round(F.col("value") * 10).cast("long")
    per_feature = long.groupBy("station", "feature").agg(F.avg("value").alias("track_mean"))
    buckets = (long.select("station", "feature", tenth.alias("_k")).distinct()
               .groupBy("station", "feature")
               .agg(F.sum("_k").alias("_s"), F.count(F.lit(1)).alias("_n")))
    bucket_mean = F.when(F.col("feature") == "energy", F.col("_s") / (F.col("_n") * 10)) \
        .otherwise(round_ratio(F.col("_s"), F.col("_n") * 10, 2))
    return (buckets.join(per_feature, ["station", "feature"])
            .select("station", "feature", bucket_mean.alias("bucket_mean"), "track_mean"))


def track_genres(tracks: DataFrame) -> DataFrame:
    """One row per (enriched track, genre of its artist); no row for null or empty genres."""
    return tracks.select("station", "chart_rank", "track_id", "track_name", "artist_name",
                         F.explode("genres").alias("genre"))


def genre_counts(genres: DataFrame) -> DataFrame:
    return genres.groupBy("station", "genre").agg(F.count(F.lit(1)).alias("rows"))


def _looks_like(genre: Column, patterns: list[str]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | genre.contains(p)
    return cond


def genre_family_total(genres: DataFrame, patterns: list[str] = HIP_HOP_PATTERNS) -> DataFrame:
    """Per station, genre rows matching any substring pattern, and distinct chart entries."""
    hits = genres.filter(_looks_like(F.col("genre"), patterns))
    return hits.groupBy("station").agg(F.count(F.lit(1)).alias("genre_rows"),
                                       F.count_distinct("chart_rank").alias("tracks"))


def genre_family_breakdown(genres: DataFrame, patterns: list[str] = HIP_HOP_PATTERNS,
                           more_than: int = 50) -> DataFrame:
    hits = genres.filter(_looks_like(F.col("genre"), patterns))
    return (hits.groupBy("station", "genre").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > more_than))


def genre_diversity(genres: DataFrame) -> DataFrame:
    return genres.groupBy("station").agg(F.count_distinct("genre").alias("genres"))
