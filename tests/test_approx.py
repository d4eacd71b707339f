"""Approximate queries against exact answers computed from the same clean plays."""

import math

from pyspark.sql import functions as F

from spinlog.jobs import playlog
from spinlog.plans import rotation, variety


def test_station_variety_within_five_percent(spark, sf001):
    clean = playlog.clean_play_log(spark, sf001)
    exact = {(r.station, r.month): r.songs for r in variety.monthly_variety(clean).collect()}
    totals = clean.groupBy("station").agg(F.count_distinct("artist", "title").alias("n")).collect()
    exact.update({(r.station, "all"): r.n for r in totals})
    got = {(r.station, r.month): r.approx_songs for r in playlog.approx_station_variety(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] and got[k] >= 1 for k in exact)


def test_repeat_gap_quantiles_rank_error(spark, sf001):
    clean = playlog.clean_play_log(spark, sf001)
    gaps = {}
    for r in rotation.repeat_gaps(clean).select("station", "gap_s").collect():
        gaps.setdefault(r.station, []).append(r.gap_s)
    for r in playlog.approx_repeat_gap_quantiles(spark, sf001).collect():
        values = sorted(gaps[r.station])
        n = len(values)
        assert r.gaps == n
        for q, got in ((0.5, r.p50_gap_s), (0.9, r.p90_gap_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_artists_bounds(spark, sf001):
    clean = playlog.clean_play_log(spark, sf001)
    n = clean.count()
    exact = {r.artist: r["count"] for r in clean.groupBy("artist").count().collect()}
    got = {r.artist: r.approx_plays for r in playlog.approx_heavy_artists(spark, sf001).collect()}
    assert all(a in got for a, c in exact.items() if c >= 0.011 * n)
    assert all(exact[a] >= 0.009 * n and abs(got[a] - exact[a]) <= 0.001 * n for a in got)
