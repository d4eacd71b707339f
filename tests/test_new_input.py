"""Changed input folders change results; stopped merges lose nothing. All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spinlog.jobs import catalogue, playlog, streams
from spinlog.operators import upsert as up
from spinlog.plans import cleaning
from spinlog.sources.tables import FEATURE_RESPONSES
from tests.helpers import airplays, epoch


def _add(spark, folder, rows):
    airplays(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/airplays.parquet")


def _songs(rows):
    return sorted((r.station, r.epoch_s, r.title) for r in rows.collect())


def test_added_files_reach_every_result(spark, tmp_path):
    folder, day = str(tmp_path), epoch("2016-05-02 10:00")
    scraped = day * 1000
    _add(spark, folder, [("007", day, scraped, "a", "x"), ("12", day + 5, scraped + 1, " ", "y")])
    assert playlog.station_totals(spark, folder).count() == 1
    runs = (streams.streaming_clean_plays, playlog.clean_play_log)
    for run in runs:
        assert _songs(run(spark, folder)) == [("007", day, "x")]
    assert streams.streaming_first_airings(spark, folder).count() == 1
    # A late row of the same quarter takes the slot over, another one is new.
    _add(spark, folder, [("007", day, scraped - 9, "a", "w"), ("12", day + 9, scraped + 2, "b", "z")])
    for run in runs:
        assert _songs(run(spark, folder)) == [("007", day, "w"), ("12", day + 9, "z")]
    first = playlog.first_plays(spark, folder)
    assert sorted(streams.streaming_first_airings(spark, folder).collect()) == sorted(first.collect())
    hourly = streams.streaming_hourly_station_plays(spark, folder)
    assert hourly.agg(F.sum("rows")).first()[0] == 4


def test_merge_stopped_before_it_is_applied_is_finished_later(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1, "p"), ("b", 1, "p"), ("c", 1, "q")], "k string, v int, part string")
    up.upsert(spark, path, rows, ["k"], ["v"], ["part"])
    newer = spark.createDataFrame([("a", 2, "p")], "k string, v int, part string")
    with monkeypatch.context() as stopped:
        calls = iter([lambda *a: None, lambda *a: None])
        stopped.setattr(up, "recover", lambda *a: next(calls)(*a))
        up.upsert(spark, path, newer, ["k"], ["v"], ["part"])
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 1, 1]
    up.recover(spark, path)
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [("a", 2), ("b", 1), ("c", 1)]


def test_merged_rows_are_moved_once(spark):
    rows = spark.createDataFrame([("a", 2, "p"), ("a", 1, "p"), ("b", 1, "q")], "k string, v int, part string")
    merged = up.merge_in_place(rows, ["part", "k"], lambda r: up.merge_rows(r, ["part", "k"], ["v"], "lowest"))
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert sorted(map(tuple, merged.collect())) == [("a", 1, "p"), ("b", 1, "q")]
    assert merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1


def test_rows_that_differ_in_their_printed_month_are_no_repeats(spark):
    rows = airplays(spark, [("A", epoch("2016-05-02 10:00"), 1, "s", "t")])
    one = cleaning.play_quality_report(rows.withColumn("month", F.lit(4)).union(rows)).first()
    assert (one.rows, one.exact_repeats, one.slot_collisions, one.kept_plays) == (2, 0, 1, 1)


def _add_features(spark, folder, rows):
    """One more file of audio-feature responses: (track, day of the fetch, tempo)."""
    rows = [(t, dt.datetime(2017, 8, day), json.dumps({"id": t, "tempo": tempo})) for t, day, tempo in rows]
    spark.createDataFrame(rows, FEATURE_RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/feature_responses.parquet")


def _tempo(spark, folder):
    return {r.track_id: r.tempo for r in catalogue.latest_audio_features(spark, folder).collect()}


def test_a_new_response_file_changes_only_its_buckets(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _add_features(spark, folder, [(f"t{i}", 1, 100.0) for i in range(200)])
    assert len(_tempo(spark, folder)) == 200
    before = set(catalogue.latest_audio_features(spark, folder).inputFiles())
    merged = []
    merge = catalogue.merge_feature_fetches
    monkeypatch.setattr(catalogue, "merge_feature_fetches", lambda s, path, rows: merged.append(rows.count()) or merge(s, path, rows))
    assert len(_tempo(spark, folder)) == 200 and merged == []
    _add_features(spark, folder, [("t7", 2, 120.0), ("t8", 1, 1.0)])
    found = _tempo(spark, folder)
    assert (found["t7"], found["t8"], len(found), merged) == (120.0, 100.0, 200, [2])
    after = set(catalogue.latest_audio_features(spark, folder).inputFiles())
    changed = {file.split("bucket=")[1].split("/")[0] for file in before ^ after}
    assert 1 <= len(changed) <= 2


def test_a_merge_stopped_half_way_is_done_again(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _add_features(spark, folder, [("a", 1, 100.0)])
    assert _tempo(spark, folder) == {"a": 100.0}
    _add_features(spark, folder, [("a", 2, 110.0), ("b", 2, 90.0)])
    merge = catalogue.merge_feature_fetches
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        def stop(*args):
            merge(*args)
            raise KeyboardInterrupt
        stopped.setattr(catalogue, "merge_feature_fetches", stop)
        _tempo(spark, folder)
    assert _tempo(spark, folder) == {"a": 110.0, "b": 90.0}


def test_a_removed_response_file_takes_its_rows_along(spark, tmp_path):
    folder = str(tmp_path)
    _add_features(spark, folder, [("a", 1, 100.0)])
    _add_features(spark, folder, [("a", 2, 110.0), ("b", 2, 90.0)])
    assert _tempo(spark, folder) == {"a": 110.0, "b": 90.0}
    kept = spark.read.parquet(f"{folder}/feature_responses.parquet").filter("fetched_at < '2017-08-02'").collect()
    spark.createDataFrame(kept, FEATURE_RESPONSES).write.mode("overwrite").parquet(f"{folder}/feature_responses.parquet")
    assert _tempo(spark, folder) == {"a": 100.0}
