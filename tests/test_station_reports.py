"""Hand-made cases for outages, suggestions, playlist updates, match audit and artists in notes."""

import datetime as dt
import json

from spinlog.plans import catalogue, charts, cleaning, mentions, outages, overlap
from spinlog.sources.tables import SEARCH_RESPONSES
from tests.helpers import airplays, epoch


def _clean(spark, rows):
    return cleaning.clean_plays(airplays(spark, [(s, epoch(at), i, a, t) for i, (s, at, a, t) in enumerate(rows)]))


def _responses(spark, items_of):
    rows = [(i, key, dt.datetime(2017, 8, 1), 200, json.dumps({"tracks": {"items": items}}))
            for i, (key, items) in enumerate(items_of.items())]
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def test_outages_reach_to_the_latest_hour_of_any_station(spark):
    at = ["2016-01-01 00:10", "2016-01-01 00:20", "2016-01-01 03:00", "2016-01-02 00:00"]
    log = airplays(spark, [("A", epoch(x), 0, None, None) for x in at] + [("B", epoch(at[0]), 0, "a", "t")])
    got = {(r.station, r.first_hour.hour): (r.hours, round(r.expected_rows, 6)) for r in outages.log_outage_report(log).collect()}
    # Midnight occurs twice in each span: A logged it both times, B only once.
    assert got == {("A", 1): (2, 0.0), ("A", 4): (20, 0.0), ("B", 1): (24, 0.5)}


def test_no_outages_in_an_empty_log(spark):
    assert outages.log_outage_report(airplays(spark, [])).count() == 0


def test_suggestions_ignore_case_and_weigh_by_overlap(spark):
    day = "2016-01-01"
    clean = _clean(spark, [
        ("A", f"{day} 00:01", "X", "ONE"), ("B", f"{day} 00:01", "x", "one"), ("B", f"{day} 00:02", "y", "two"),
        ("B", f"{day} 00:03", "y", "two"), ("C", f"{day} 00:01", "z", "three")])
    got = [tuple(r) for r in overlap.song_suggestions(clean).collect()]
    # Half of B's songs are aired by A too; C shares nothing with anyone.
    assert got == [("A", 1, "y", "two", 100, 1)]


def test_suggestions_make_no_row_per_song_and_pair_of_stations(spark, monkeypatch):
    """Forty stations share one song and air a hundred of their own each; equal scores go by name."""
    monkeypatch.setattr(overlap, "PLAYS_PER_PART", 1000)
    start = epoch("2016-01-01 00:00")
    plays = [(f"S{s:02d}", start + i, i, "a" if i else "all", f"{s:02d}-{i:03d}" if i else "all") for s in range(40) for i in range(101)]
    found = overlap.song_suggestions(cleaning.clean_plays(airplays(spark, plays)), k=2)
    above, _ = found._jdf.queryExecution().optimizedPlan().toString().split("FlatMapCoGroupsInArrow")
    assert "Join" not in above
    got = {(r.station, r["rank"]): (r.title_lc, r.score, r.stations) for r in found.collect()}
    assert len(got) == 80
    assert (got["S00", 1], got["S00", 2]) == (("01-001", 1, 1), ("01-002", 1, 1))
    assert (got["S07", 1], got["S07", 2]) == (("00-001", 1, 1), ("00-002", 1, 1))


def test_playlist_loses_and_regains_a_track(spark):
    plays = [("S", f"2016-01-01 00:0{i}", "a", "old") for i in range(2)]
    plays += [("S", f"2016-03-01 00:0{i}", "b", "new") for i in range(3)]
    plays += [("S", f"2016-04-01 00:0{i}", "a", "old") for i in range(4)]
    plays += [("T", "2016-05-01 00:00", "c", "unknown")]
    responses = _responses(spark, {"a  old": [{"id": "o", "uri": "u:old"}], "b  new": [{"id": "n", "uri": "u:new"}]})
    got = catalogue.playlist_updates(charts.charts_to_date(_clean(spark, plays), k=1), responses)
    assert sorted(map(tuple, got.collect())) == [
        ("S", "2016-01", "u:old", "add"), ("S", "2016-03", "u:new", "add"), ("S", "2016-03", "u:old", "remove"),
        ("S", "2016-04", "u:new", "remove"), ("S", "2016-04", "u:old", "add")]


def test_audit_finds_the_right_hit_behind_a_wrong_one(spark):
    def hit(track, name, *artists):
        return {"id": track, "name": name, "artists": [{"name": a} for a in artists]}

    at = "2016-01-01 00:0"
    clean = _clean(spark, [("S", f"{at}1", "Élan", "Go"), ("S", f"{at}2", "b", "t"), ("S", f"{at}3", "c", "none"), ("S", f"{at}4", "b", "gone")])
    responses = _responses(spark, {
        "Élan  Go": [hit("1", "Gone", "Élan"), hit("2", None, "Élan"), hit("3", " GO - Remastered", "x", "ÉLAN ")],
        "b  t": [hit("4", "t", "bb")], "c  none": [], "b  gone": [hit("5", "gone", "b")]})
    got = {r.title: tuple(r)[2:] for r in catalogue.match_audit(clean, responses).collect()}
    assert got == {"Go": (1, 3, "1", 2, "3"), "t": (1, 1, "4", None, None), "gone": (1, 1, "5", 0, "5")}


def test_notes_mention_whole_names_within_a_line(spark):
    posted = dt.datetime(2016, 1, 8, 0, 0, 0)
    lines = [("S", 1, posted, "Tonight: THE Fox-es, live!"), ("S", 1, posted, "the foxes again"), ("S", 2, posted, "the"),
             ("S", 2, posted, "foxes"), ("S", 3, posted, "foxesque"), ("S", 4, posted, "")]
    notes = spark.createDataFrame(lines, "station string, note_id long, posted_at timestamp, line string")
    clean = _clean(spark, [
        ("S", "2015-12-31 23:59:59", "The Foxes", "t"), ("S", "2016-01-01 00:00", "The Foxes", "t"),
        ("S", "2016-01-08 00:00", "the foxes!", "t"), ("S", "2016-01-14 23:59:59", "The Foxes", "t"),
        ("S", "2016-01-15 00:00", "The Foxes", "t"), ("T", "2016-01-08 00:00", "Foxes", "t"), ("S", "2016-01-08 00:01", "!", "t")])
    got = sorted(map(tuple, mentions.note_artist_mentions(notes, clean).collect()))
    assert got == [("S", "foxes", 2, 0, 0), ("S", "the foxes", 1, 1, 2)]
