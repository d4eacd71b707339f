from spinlog.plans import profile

COLUMNS = ("station string, chart_rank int, artist string, title string, track_id string, "
           "track_name string, artist_id string, artist_name string, popularity bigint, "
           "genres array<string>, energy double, danceability double, acousticness double, "
           "liveness double, valence double, loudness double, instrumentalness double, tempo double, "
           "duration_ms bigint")


def _tracks(spark, rows):
    full = []
    for i, (duration, value, genres) in enumerate(rows):
        full.append(("S", i + 1, "a", "t", f"tr{i}", "n", "ar", "A", 40, genres, value, value, value,
                     value, value, -5.0, value, 120.0, duration))
    return spark.createDataFrame(full, COLUMNS)


def test_duration_distribution_rounds_seconds_up_to_sixty(spark):
    got = profile.duration_distribution(_tracks(spark, [(236000, 0.1, None), (510000, 0.1, None)])).collect()
    assert [(r.minute, r.seconds, r.tracks, r.station_tracks, r.pct) for r in got] == [(3, 60, 1, 2, 50.0)]


def test_mean_duration_keeps_both_formulas(spark):
    got = profile.mean_duration(_tracks(spark, [(210000, 0.1, None)])).first()
    assert got.mean_minutes == 3.5 and abs(got.report_minutes - 3.8) < 1e-12


def test_feature_mean_ignores_bucket_sizes(spark):
    rows = [(200000, v, None) for v in (0.1, 0.1, 0.1, 0.9)]
    got = {r.feature: r for r in profile.feature_mean(_tracks(spark, rows)).collect()}
    assert got["danceability"].bucket_mean == 0.5
    assert abs(got["energy"].track_mean - 0.3) < 1e-12


def test_genres_explode_and_family(spark):
    tracks = _tracks(spark, [(1, 0.1, ["hip hop", "rap"]), (1, 0.1, []), (1, 0.1, None),
                             (1, 0.1, ["christian worship"])])
    genres = profile.track_genres(tracks)
    assert genres.count() == 3
    fam = profile.genre_family_total(genres).first()
    assert (fam.genre_rows, fam.tracks) == (3, 2)
