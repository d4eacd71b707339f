"""Physical plans stay JVM-side and never form all pairs of rows."""

import contextlib
import io

import pytest

from spinlog.jobs import catalogue, playlog, text

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

JOBS = [
    (playlog, ["clean_play_log", "station_chart_trend", "seasonal_chart_trend", "shared_hits",
               "shared_artist_trend", "station_overlap", "shared_songs", "widest_reach",
               "artist_reach", "song_lifecycle", "pair_gap_histogram", "mean_pair_gap",
               "min_repeat_gap", "repeated_plays", "play_quality_report", "station_report",
               "plays_by_format", "local_time_check", "timestamp_collisions", "hour_budget",
               "approx_station_variety", "approx_repeat_gap_quantiles", "approx_heavy_artists",
               "transmitter_value_summary", "artist_rotation_share", "top_songs_chart"]),
    (catalogue, ["match_tracks", "enrich_chart", "chart_match_rate", "feature_distribution",
                 "feature_extremes", "duration_distribution", "feature_mean", "genre_family_total"]),
    (text, ["top_words", "station_top_words", "word_count", "tokenize_lines", "line_stats"]),
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in JOBS for n in names])
def test_plan_has_no_pairs_or_python(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}\n{plan}"


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(playlog.top_songs_chart(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_clean_scan_prunes_columns_and_pushes_ranges(spark, sf0001):
    from spinlog.plans import charts
    clean = playlog.clean_play_log(spark, sf0001)
    plan = _plan(charts.in_days(clean, "2016-07-01", "2016-08-31").select("station", "artist"))
    assert "PushedFilters: [IsNotNull(epoch_s), GreaterThanOrEqual(epoch_s" in plan
    assert "ReadSchema: struct<epoch_s:bigint,artist:string>" in plan
