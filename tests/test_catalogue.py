import datetime as dt
import json

from spinlog.plans import catalogue as cat
from spinlog.sources.tables import ARTIST_RESPONSES, FEATURE_RESPONSES, SEARCH_RESPONSES

T0 = dt.datetime(2017, 8, 1, 12, 0, 0)


def _hit(track, artist):
    return json.dumps({"tracks": {"items": [{"id": track, "uri": f"catalog:track:{track}", "name": track,
                                             "artists": [{"id": artist, "name": artist}]}], "total": 1}})


def _chart(spark):
    rows = [("S", i + 1, f"a{i}", f"t{i}", 10) for i in range(5)]
    return spark.createDataFrame(rows, "station string, rank int, artist string, title string, plays bigint")


def _responses(spark):
    rows = [(1, "a0  t0", T0, 200, _hit("tr0", "ar0")),
            (2, "a1  t1", T0, 200, json.dumps({"tracks": {"items": [], "total": 0}})),
            (3, "a2  t2", T0, 200, "{}"),
            (4, "a3  t3", T0, 200, '{"tracks": {"items": [{"id": "tr3"'),
            (5, "a0  t0", T0 - dt.timedelta(days=1), 200, _hit("old", "old")),
            (6, "a0  t0", T0 + dt.timedelta(days=1), 503, None)]
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def test_match_tracks_keeps_every_entry(spark):
    m = {r.rank: r for r in cat.match_tracks(_chart(spark), _responses(spark)).collect()}
    assert len(m) == 5
    assert (m[1].track_id, m[1].artist_id, m[1].hits) == ("tr0", "ar0", 1)
    assert (m[2].track_id, m[2].hits) == (None, 0)
    assert (m[3].track_id, m[3].hits) == (None, None)
    assert m[3].response_id == 3 and m[4].response_id is None and m[5].response_id is None


def test_enrich_and_playlist(spark):
    matches = cat.match_tracks(_chart(spark), _responses(spark))
    feats = spark.createDataFrame([("tr0", T0, json.dumps({"id": "tr0", "energy": 0.5, "duration_ms": 200000})),
                                   ("tr0", T0 - dt.timedelta(days=2), json.dumps({"id": "tr0", "energy": 0.1})),
                                   ("tr9", T0, "{}")], FEATURE_RESPONSES)
    arts = spark.createDataFrame([("ar0", T0, json.dumps({"id": "ar0", "name": "A", "popularity": 7,
                                                          "genres": None}))], ARTIST_RESPONSES)
    features = cat.latest_audio_features(feats)
    assert [(r.track_id, r.energy) for r in features.collect()] == [("tr0", 0.5)]
    artists = cat.latest_artists(arts)
    enriched = cat.enrich_tracks(matches, features, artists).collect()
    assert len(enriched) == 1 and enriched[0].genres is None and enriched[0].duration_ms == 200000
    assert [r.uri for r in cat.playlist(matches).collect()] == ["catalog:track:tr0"]


def test_feature_upsert_newer_wins_and_is_idempotent(spark, tmp_path):
    from spinlog.jobs.catalogue import merge_feature_fetches
    path = str(tmp_path / "features")
    first = spark.createDataFrame([("t1", T0, json.dumps({"id": "t1", "tempo": 100.0})),
                                   ("t2", T0, json.dumps({"id": "t2", "tempo": 90.0}))], FEATURE_RESPONSES)
    later = spark.createDataFrame([("t1", T0 + dt.timedelta(days=1), json.dumps({"id": "t1", "tempo": 120.0})),
                                   ("t2", T0 - dt.timedelta(days=1), json.dumps({"id": "t2", "tempo": 1.0}))],
                                  FEATURE_RESPONSES)
    merge_feature_fetches(spark, path, first)
    merge_feature_fetches(spark, path, later)
    merge_feature_fetches(spark, path, later)
    got = {r.track_id: r.tempo for r in spark.read.parquet(path).collect()}
    assert got == {"t1": 120.0, "t2": 90.0}
