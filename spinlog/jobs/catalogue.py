"""Catalogue jobs: chart matching, feature and artist tables, enrichment and profiles.

Each enrichment step is written as a stage table; a restarted run reuses the
stages already committed instead of recomputing or duplicating them. The
feature and artist tables are maintained by upsert, so a later fetch batch
merged into them replaces older records by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.jobs.playlog import clean_play_log
from spinlog.operators.growing import up_to_date
from spinlog.operators.stages import stage
from spinlog.operators.upsert import hash_bucket, upsert
from spinlog.plans import catalogue as cat
from spinlog.plans import charts, profile
from spinlog.sources.tables import read_table
from spinlog.workspace import table_path

MATCHED = ["airplays", "search_responses"]
ALL = [*MATCHED, "feature_responses", "artist_responses"]
CHART_SIZE = 200
BUCKETS = 32


def chart_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage: each station's top-200 chart matched to its latest usable search result."""
    def build() -> DataFrame:
        chart = charts.top_songs(clean_play_log(spark, data_dir), CHART_SIZE)
        return cat.match_tracks(chart, read_table(spark, data_dir, "search_responses"))
    return stage(spark, table_path(spark, data_dir, "chart_matches", MATCHED), build)


def match_tracks(spark, data_dir):
    return chart_matches(spark, data_dir).select(*cat.MATCH_COLUMNS)


def merge_feature_fetches(spark: SparkSession, path: str, responses: DataFrame) -> None:
    """Upsert a batch of feature fetches into the feature table at ``path``."""
    rows = cat.latest_audio_features(responses).withColumn("bucket", hash_bucket("track_id", BUCKETS))
    upsert(spark, path, rows, ["track_id"], ["fetched_at"], ["bucket"], prefer="highest")


def merge_artist_fetches(spark: SparkSession, path: str, responses: DataFrame) -> None:
    """Upsert a batch of artist fetches into the artist table at ``path``."""
    rows = cat.latest_artists(responses).withColumn("bucket", hash_bucket("artist_id", BUCKETS))
    upsert(spark, path, rows, ["artist_id"], ["fetched_at"], ["bucket"], prefer="highest")


def _feature_table(spark: SparkSession, data_dir: str, keep_bucket: bool = False) -> DataFrame:
    """The feature table; only response files that came since the last run are read and merged."""
    path = up_to_date(spark, table_path(spark, data_dir, "audio_features"), data_dir, "feature_responses",
                      lambda table, rows: merge_feature_fetches(spark, table, rows))
    return spark.read.parquet(path).select(*cat.FEATURE_COLUMNS, *(["bucket"] if keep_bucket else []))


def _artist_table(spark: SparkSession, data_dir: str, keep_bucket: bool = False) -> DataFrame:
    """The artist table; only response files that came since the last run are read and merged."""
    path = up_to_date(spark, table_path(spark, data_dir, "artists"), data_dir, "artist_responses",
                      lambda table, rows: merge_artist_fetches(spark, table, rows))
    return spark.read.parquet(path).select(*cat.ARTIST_COLUMNS, *(["bucket"] if keep_bucket else []))


def _needed(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of a bucketed catalogue table whose key is in ``keys`` (a chart-sized set).

    Only the bucket partitions holding a wanted key are read.
    """
    wanted = keys.select(key).distinct().withColumn("bucket", hash_bucket(key, BUCKETS))
    # At most BUCKETS small integers reach the driver; they prune partitions statically.
    buckets = [r[0] for r in wanted.select("bucket").distinct().collect()]
    return (table.filter(F.col("bucket").isin(buckets))
            .join(wanted, ["bucket", key], "left_semi").drop("bucket"))


def chart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = chart_matches(spark, data_dir).filter(F.col("track_id").isNotNull())
    return _needed(_feature_table(spark, data_dir, True), matches, "track_id")


def chart_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = chart_matches(spark, data_dir).filter(F.col("artist_id").isNotNull())
    return _needed(_artist_table(spark, data_dir, True), matches, "artist_id")


def latest_audio_features(spark, data_dir):
    return _feature_table(spark, data_dir)


def latest_artists(spark, data_dir):
    return _artist_table(spark, data_dir)


def enrich_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage: the enriched track table built from the matches, features and artists stages."""
    def build() -> DataFrame:
        return cat.enrich_tracks(chart_matches(spark, data_dir), chart_features(spark, data_dir),
                                 chart_artists(spark, data_dir))
    return stage(spark, table_path(spark, data_dir, "enriched_tracks", ALL), build) \
        .select(*cat.ENRICHED_COLUMNS)


def chart_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage: one playlist table of matched chart URIs for all stations."""
    def build() -> DataFrame:
        return cat.playlist(chart_matches(spark, data_dir))
    return stage(spark, table_path(spark, data_dir, "chart_playlist", MATCHED), build)


def chart_match_rate(spark, data_dir):
    return cat.chart_match_rate(chart_matches(spark, data_dir), chart_features(spark, data_dir),
                                enrich_chart(spark, data_dir))


def artist_popularity(spark, data_dir):
    return profile.artist_popularity(enrich_chart(spark, data_dir))


def feature_distribution(spark, data_dir):
    return profile.feature_distribution(enrich_chart(spark, data_dir))


def track_summary(spark, data_dir):
    return profile.track_summary(enrich_chart(spark, data_dir))


def feature_extremes(spark, data_dir):
    return profile.feature_extremes(enrich_chart(spark, data_dir))


def duration_extremes(spark, data_dir):
    return profile.duration_extremes(enrich_chart(spark, data_dir))


def duration_distribution(spark, data_dir):
    return profile.duration_distribution(enrich_chart(spark, data_dir))


def mean_duration(spark, data_dir):
    return profile.mean_duration(enrich_chart(spark, data_dir))


def feature_mean(spark, data_dir):
    return profile.feature_mean(enrich_chart(spark, data_dir))


def track_genres(spark, data_dir):
    return profile.track_genres(enrich_chart(spark, data_dir))


def genre_counts(spark, data_dir):
    return profile.genre_counts(track_genres(spark, data_dir))


def genre_family_total(spark, data_dir):
    return profile.genre_family_total(track_genres(spark, data_dir))


def genre_family_breakdown(spark, data_dir):
    return profile.genre_family_breakdown(track_genres(spark, data_dir))


def genre_diversity(spark, data_dir):
    return profile.genre_diversity(track_genres(spark, data_dir))


def catalogue_refetch_gaps(spark, data_dir):
    return cat.refetch_gaps(read_table(spark, data_dir, "search_responses"))


def hourly_sound_profile(spark, data_dir):
    return cat.hourly_sound_profile(clean_play_log(spark, data_dir), read_table(spark, data_dir, "search_responses"),
                                    latest_audio_features(spark, data_dir))


def catalogue_fetch_backlog(spark, data_dir):
    return cat.fetch_backlog(clean_play_log(spark, data_dir), read_table(spark, data_dir, "search_responses"),
                             latest_audio_features(spark, data_dir), latest_artists(spark, data_dir))


def catalogue_match_audit(spark, data_dir):
    return cat.match_audit(clean_play_log(spark, data_dir), read_table(spark, data_dir, "search_responses"))


def playlist_updates(spark, data_dir):
    charted = charts.charts_to_date(clean_play_log(spark, data_dir), CHART_SIZE)
    return cat.playlist_updates(charted, read_table(spark, data_dir, "search_responses"))
