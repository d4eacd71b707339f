"""Play-log jobs. All play analyses read the clean play table written once by
``clean_play_log`` and reused afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators.growing import up_to_date
from spinlog.operators.observe import observed
from spinlog.operators.stages import stage, write_table
from spinlog.operators.upsert import upsert
from spinlog.plans import (charts, cleaning, novelty, outages, overlap, rotation, spelling, stations as st,
                           variety, volume)
from spinlog.sources.tables import read_table
from spinlog.workspace import table_path

from pyspark.sql import functions as F


def airplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airplays")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def merge_plays(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Merge raw log rows into the clean play table at ``table``: per station and second the earliest scrape wins.

    Winners without a song go to a quarantine table beside it.
    """
    upsert(spark, table, cleaning.stored_rows(rows), cleaning.STORED_SLOT, cleaning.SLOT_ORDER, cleaning.STORED_BY,
           prefer="lowest", size=rows.count())
    write_table(cleaning.stored_blanks(spark.read.schema(cleaning.STORED).parquet(table)), f"{table}-quarantine")


def clean_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean play table, with all log files merged that came since the last run.

    Only the months that new rows fall into are written again. A run that stopped half
    way is made up for by the next one, so rows never double.
    """
    path = up_to_date(spark, table_path(spark, data_dir, "plays"), data_dir, "airplays",
                      lambda table, rows: merge_plays(spark, table, rows))
    return cleaning.stored_plays(spark.read.schema(cleaning.STORED).parquet(path))


def earliest_plays(spark, data_dir, n: int = 10):
    from spinlog.functions.calendar import hour_label
    from spinlog.operators.topk import top_k
    ranked = top_k(clean_play_log(spark, data_dir), ["station"], ["epoch_s"], n)
    return ranked.select("station", "rank", "epoch_s", hour_label("epoch_s").alias("hour_label"),
                         "artist", "title")


def timestamp_collisions(spark, data_dir):
    return cleaning.timestamp_collisions(airplays(spark, data_dir))


def day_timeline(spark, data_dir, day: str = "2016-04-18"):
    return cleaning.day_timeline(airplays(spark, data_dir), day)


def play_quality_report(spark, data_dir):
    return cleaning.play_quality_report(airplays(spark, data_dir))


def station_totals(spark, data_dir):
    return volume.station_totals(clean_play_log(spark, data_dir))


def daily_play_volume(spark, data_dir):
    return volume.daily_play_volume(clean_play_log(spark, data_dir))


def monthly_play_volume(spark, data_dir):
    return volume.monthly_play_volume(clean_play_log(spark, data_dir))


def daily_airtime(spark, data_dir):
    return volume.daily_airtime(clean_play_log(spark, data_dir))


def hourly_profile(spark, data_dir, weekday: str = "Monday"):
    return volume.hourly_profile(clean_play_log(spark, data_dir), weekday)


def hour_budget(spark, data_dir, weekday: str = "Monday", hour: int = 12):
    return volume.hour_budget(clean_play_log(spark, data_dir), weekday, hour)


def daily_song_plays(spark, data_dir):
    return rotation.daily_song_plays(clean_play_log(spark, data_dir))


def rotation_histogram(spark, data_dir):
    return rotation.rotation_histogram(daily_song_plays(spark, data_dir))


def mean_rotation(spark, data_dir):
    return rotation.mean_rotation(daily_song_plays(spark, data_dir))


def repeated_plays(spark, data_dir):
    return rotation.repeated_plays(clean_play_log(spark, data_dir))


def pair_gap_histogram(spark, data_dir):
    return rotation.pair_gap_histogram(clean_play_log(spark, data_dir))


def network_gap_histogram(spark, data_dir):
    return rotation.pair_gap_histogram(clean_play_log(spark, data_dir), scope="any")


def mean_pair_gap(spark, data_dir):
    return rotation.mean_pair_gap(pair_gap_histogram(spark, data_dir))


def min_repeat_gap(spark, data_dir):
    return rotation.min_repeat_gap(clean_play_log(spark, data_dir))


def daily_variety(spark, data_dir, days_of_month: Sequence[int] | None = None):
    return variety.daily_variety(clean_play_log(spark, data_dir), days_of_month)


def station_daypart_profile(spark, data_dir):
    return variety.daypart_profile(clean_play_log(spark, data_dir))


def monthly_variety(spark, data_dir):
    return variety.monthly_variety(clean_play_log(spark, data_dir))


def mean_variety(spark, data_dir):
    clean = clean_play_log(spark, data_dir)
    return variety.mean_variety(variety.daily_variety(clean), variety.monthly_variety(clean))


def artist_ranking(spark, data_dir):
    return charts.artist_ranking(clean_play_log(spark, data_dir))


def song_ranking(spark, data_dir):
    return charts.song_ranking(clean_play_log(spark, data_dir))


def top_songs_chart(spark, data_dir, k: int = 200):
    return charts.top_songs(clean_play_log(spark, data_dir), k)


def seasonal_top_songs(spark, data_dir):
    return charts.seasonal_top_songs(clean_play_log(spark, data_dir))


def weekly_station_chart(spark, data_dir, k: int = 10):
    return charts.weekly_chart(clean_play_log(spark, data_dir), k)


def station_chart_trend(spark, data_dir, k: int = 10):
    clean = clean_play_log(spark, data_dir)
    return charts.chart_trend(clean, charts.top_songs(clean, k))


def seasonal_chart_trend(spark, data_dir):
    clean = clean_play_log(spark, data_dir)
    return charts.chart_trend(clean, charts.seasonal_top_songs(clean))


def shared_hits(spark, data_dir, k: int = 10):
    return charts.shared_hits(charts.top_songs(clean_play_log(spark, data_dir), k))


def shared_artist_trend(spark, data_dir, k: int = 10):
    clean = clean_play_log(spark, data_dir)
    return charts.shared_artist_trend(clean, charts.shared_hits(charts.top_songs(clean, k)))


def station_overlap(spark, data_dir):
    return overlap.station_overlap(clean_play_log(spark, data_dir))


def shared_songs(spark, data_dir, station: str = "KQZX"):
    return overlap.shared_songs(clean_play_log(spark, data_dir), station)


def widest_reach(spark, data_dir):
    return overlap.widest_reach(clean_play_log(spark, data_dir))


def artist_reach(spark, data_dir):
    return overlap.artist_reach(clean_play_log(spark, data_dir))


def first_plays(spark, data_dir):
    return novelty.first_plays(clean_play_log(spark, data_dir))


def new_songs_by_day(spark, data_dir):
    return novelty.new_songs_by_day(first_plays(spark, data_dir))


def new_songs_by_month(spark, data_dir):
    return novelty.new_songs_by_month(first_plays(spark, data_dir))


def mean_new_songs(spark, data_dir, after: str = "2016-04"):
    return novelty.mean_new_songs(first_plays(spark, data_dir), after)


def new_songs_by_weekday(spark, data_dir):
    return novelty.new_songs_by_weekday(first_plays(spark, data_dir))


def new_songs_by_hour(spark, data_dir):
    return novelty.new_songs_by_hour(first_plays(spark, data_dir))


def song_lifecycle(spark, data_dir):
    return novelty.song_lifecycle(clean_play_log(spark, data_dir))


def plays_by_format(spark, data_dir):
    return st.plays_by_format(clean_play_log(spark, data_dir), stations(spark, data_dir))


def local_time_check(spark, data_dir):
    return st.local_time_check(airplays(spark, data_dir), stations(spark, data_dir))


def station_report(spark, data_dir):
    return st.station_report(clean_play_log(spark, data_dir), stations(spark, data_dir))


def observed_play_total(spark, data_dir):
    """Plays per station; the total over all clean plays is observed in the same pass.

    After an action on the returned DataFrame, its ``play_total`` attribute (a
    ``pyspark.sql.Observation``) holds ``{"total_plays": n}`` in ``.get``.
    """
    # The observation lives in a child session (same SparkContext), so the
    # caller's session never carries observation state into later jobs.
    child = spark.newSession()
    clean = clean_play_log(child, data_dir)
    watched, obs = observed(clean, "play_total", F.count(F.lit(1)).alias("total_plays"))
    out = watched.groupBy("station").agg(F.count(F.lit(1)).alias("plays"))
    out.play_total = obs
    return out


def doubled_transmitters(spark, data_dir):
    return st.doubled_transmitters(stations(spark, data_dir))


def transmitter_square_pairs(spark, data_dir):
    return st.transmitter_square_pairs(stations(spark, data_dir))


def transmitter_value_summary(spark, data_dir):
    return st.transmitter_value_summary(stations(spark, data_dir))


def stations_by_format(spark, data_dir):
    return st.stations_by_format(stations(spark, data_dir))


def approx_station_variety(spark, data_dir):
    return variety.approx_station_variety(clean_play_log(spark, data_dir))


def approx_repeat_gap_quantiles(spark, data_dir):
    return rotation.approx_repeat_gap_quantiles(clean_play_log(spark, data_dir))


def approx_heavy_artists(spark, data_dir):
    return charts.heavy_artists(clean_play_log(spark, data_dir))


def artist_rotation_share(spark, data_dir, k: int = 10):
    return charts.artist_rotation_share(clean_play_log(spark, data_dir), k)


def station_song_lead(spark, data_dir, after: str = "2016-04"):
    return novelty.station_song_lead(clean_play_log(spark, data_dir), after)


def song_spelling_map(spark, data_dir):
    spelled = stage(spark, table_path(spark, data_dir, "spellings", ["airplays"]),
                    lambda: spelling.spellings(clean_play_log(spark, data_dir)))
    return spelling.song_spelling_map(spelled)


def log_outage_report(spark, data_dir):
    return outages.log_outage_report(airplays(spark, data_dir))


def song_suggestions(spark, data_dir, k: int = 10):
    return overlap.song_suggestions(clean_play_log(spark, data_dir), k)
