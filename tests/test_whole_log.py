"""Analyses over the whole play log: sound by hour, missing lookups, spellings and leads. All rows are made up."""

import datetime as dt
import json

import pytest

from spinlog.plans import catalogue as cat
from spinlog.plans import cleaning, novelty, spelling
from spinlog.sources.tables import ARTIST_RESPONSES, FEATURE_RESPONSES, SEARCH_RESPONSES
from tests.helpers import airplays, epoch

T0 = dt.datetime(2017, 8, 1)


def _clean(spark, plays):
    return cleaning.clean_plays(airplays(spark, [(s, e, i, a, t) for i, (s, e, a, t) in enumerate(plays)]))


def _responses(spark, found):
    """(key, track, artist, day): a response whose first hit is that track; ``track`` may be a whole body instead."""
    rows = []
    for i, (key, track, artist, day) in enumerate(found):
        hit = {"tracks": {"items": [{"id": track, "artists": [{"id": artist}]}, {"id": "second", "artists": []}]}}
        body = track if track is None or track.startswith("{") else json.dumps(hit)
        rows.append((i, key, T0 + dt.timedelta(days=day), 503 if body is None else 200, body))
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def _features(spark, **tempo):
    rows = [(t, T0, json.dumps({"id": t, "tempo": v, "energy": 0.5})) for t, v in tempo.items()]
    return cat.latest_audio_features(spark.createDataFrame(rows, FEATURE_RESPONSES))


def test_sound_profile_joins_spellings_and_weighs_plays(spark):
    hour = epoch("2016-05-02 10:00")
    clean = _clean(spark, [("S", hour, "ABBA", "Ä"), ("S", hour + 60, "Abba", "ä"), ("S", hour + 120, "b", "c"),
                           ("S", hour + 180, "no", "hit"), ("S", hour + 86400, "quiet", "x"), ("S", hour + 3600, "no", "hit")])
    responses = _responses(spark, [("abba  ä", "old", "a", 0), ("ABBA  Ä", "t1", "a", 1), ("b  c", "t2", "b", 0),
                                   ("quiet  x", "t3", "q", 0)])
    got = {r.hour: r for r in cat.hourly_sound_profile(clean, responses, _features(spark, old=1.0, t1=90.0, t2=120.0, t3=None)).collect()}
    assert (got[10].plays, got[10].described, got[10].tempo, got[10].energy, got[10].valence) == (5, 4, 100.0, 0.5, None)
    assert (got[11].plays, got[11].described, got[11].tempo) == (1, 0, None)


def test_backlog_adds_up_plays_that_lead_to_one_lookup(spark):
    start = epoch("2016-05-02 10:00")
    songs = [("a", "x"), ("a", "x"), ("A", "X"), ("a", "y"), ("new", "n"), ("failed", "f"), ("cut", "c"), ("none", "z"), ("empty", "e")]
    clean = _clean(spark, [("S", start + i, *song) for i, song in enumerate(songs)])
    responses = _responses(spark, [
        ("a  x", "t1", "p", 0), ("A  X", "t1", "p", 0), ("a  y", "t2", "q", 0), ("failed  f", None, None, 0),
        ("cut  c", '{"tracks": {"it', None, 0), ("none  z", "{}", None, 0), ("empty  e", '{"tracks": {"items": []}}', None, 0),
        ("unplayed  u", "t9", "r", 0)])
    artists = cat.latest_artists(spark.createDataFrame([("q", T0, '{"id": "q"}'), ("p", T0, "{}")], ARTIST_RESPONSES))
    got = cat.fetch_backlog(clean, responses, _features(spark, t2=1.0), artists).collect()
    assert sorted(map(tuple, got)) == [("artist", "p", 3), ("features", "t1", 3), ("search", "cut  c", 1),
                                       ("search", "failed  f", 1), ("search", "new  n", 1)]


def test_spellings_of_one_song(spark):
    apart = "BEYONCE\u0301"  # the accent is a character of its own
    rows = [("Beyoncé", "Halo", 3), ("BEYONCÉ", " halo ", 3), ("Beyonce", "Halo", 9), ("Beyoncé", "Ha lo", 1),
            (" beyoncé", "HALO", 2), ("Ǆ", "x", 1), ("ǆ", "X", 1)]
    got = spelling.song_spelling_map(spark.createDataFrame(rows, "artist string, title string, plays long")).collect()
    assert {(r.artist, r.title): (r.song_artist, r.song_title, r.song_plays, r.spellings) for r in got} == {
        ("Beyoncé", "Halo"): ("BEYONCÉ", " halo ", 8, 3), ("BEYONCÉ", " halo "): ("BEYONCÉ", " halo ", 8, 3),
        (" beyoncé", "HALO"): ("BEYONCÉ", " halo ", 8, 3), ("Beyonce", "Halo"): ("Beyonce", "Halo", 9, 1),
        ("Beyoncé", "Ha lo"): ("Beyoncé", "Ha lo", 1, 1), ("Ǆ", "x"): ("Ǆ", "x", 2, 2), ("ǆ", "X"): ("Ǆ", "x", 2, 2)}


def test_who_airs_songs_first(spark):
    old, day = epoch("2016-04-30 23:59:59"), epoch("2016-05-01 00:00")
    clean = _clean(spark, [
        ("A", old, "o", "old"), ("B", day, "o", "old"), ("A", day, "s", "new"), ("B", day + 43200, "S", "New"),
        ("B", day + 90000, "s", "new"), ("A", day + 5, "t", "tie"), ("B", day + 5, "T", "TIE"), ("A", day + 7, "u", "alone")])
    got = {r.station: (r.shared_songs, r.led, r.mean_lag_days) for r in novelty.station_song_lead(clean).collect()}
    assert got == {"A": (2, 2, 0.0), "B": (2, 1, 0.25)}
