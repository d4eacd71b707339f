import random

import pytest
from pyspark.sql import functions as F

from spinlog.jobs import playlog, streams
from spinlog.plans import cleaning
from spinlog.plans.cleaning import CLEAN_COLUMNS
from spinlog.streaming import plays
from spinlog.streaming.slots import clean_from_slots, merge_into_slots, read_slots


def test_merge_order_and_split_do_not_matter(spark, sf0001, tmp_path):
    raw = playlog.airplays(spark, sf0001)
    expected = sorted(playlog.clean_play_log(spark, sf0001).collect())
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=11)
    random.Random(2).shuffle(parts)
    root = str(tmp_path / "merge")
    for part in parts:
        merge_into_slots(spark, f"{root}/slots", part)
    merge_into_slots(spark, f"{root}/slots", parts[0])
    got = clean_from_slots(read_slots(spark, f"{root}/slots")).select(*CLEAN_COLUMNS).collect()
    assert sorted(got) == expected


def test_plays_merged_file_by_file(spark, sf0001, tmp_path):
    """Files may come in any order and repeat rows; only months they touch are written again."""
    raw = playlog.airplays(spark, sf0001)
    parts = [*raw.randomSplit([1.0, 1.0], seed=5), raw.filter("epoch_s < 1456790400"), raw.filter("epoch_s < 1456790400")]
    folder, arrived = str(tmp_path), raw.limit(0)
    for part in parts:
        before = set(playlog.clean_play_log(spark, folder).inputFiles()) if arrived.count() else set()
        part.write.mode("append").parquet(f"{folder}/airplays.parquet")
        arrived = arrived.union(part)
        got = playlog.clean_play_log(spark, folder)
        assert sorted(got.collect()) == sorted(cleaning.clean_plays(arrived).collect())
    kept = before & set(got.inputFiles())
    assert kept and not any(month in file for file in kept for month in ("month=2016-01", "month=2016-02"))


def test_first_airings_survive_a_stop_between_the_two_writes(spark, sf0001, monkeypatch, tmp_path):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    playlog.airplays(spark, sf0001).write.parquet(f"{tmp_path}/airplays.parquet")
    with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped"):
        stopped.setattr(plays, "upsert", stop)
        streams.streaming_first_airings(spark, str(tmp_path))
    assert sorted(streams.streaming_first_airings(spark, str(tmp_path)).collect()) == \
        sorted(playlog.first_plays(spark, sf0001).collect())


def test_streams_reach_the_batch_answers(spark, sf0001):
    from spinlog.jobs import text
    assert sorted(streams.streaming_clean_plays(spark, sf0001).collect()) == \
        sorted(playlog.clean_play_log(spark, sf0001).collect())
    assert sorted(streams.streaming_first_airings(spark, sf0001).collect()) == \
        sorted(playlog.first_plays(spark, sf0001).collect())
    assert sorted(streams.streaming_note_word_counts(spark, sf0001).collect()) == \
        sorted(text.word_count(spark, sf0001).collect())
    hourly = streams.streaming_hourly_station_plays(spark, sf0001)
    raw = playlog.airplays(spark, sf0001)
    assert hourly.agg(F.sum("rows")).first()[0] == raw.count()


def test_hourly_counts_add_a_redone_batch_once_and_keep_no_stream_state(spark, sf0001, monkeypatch, tmp_path):
    def stop_after(*args, **kwargs):
        upsert(*args, **kwargs)
        raise RuntimeError("stopped")

    raw, root, upsert = playlog.airplays(spark, sf0001), f"{tmp_path}/table", plays.upsert
    for part in raw.randomSplit([1.0, 1.0], seed=3):
        part.write.mode("append").parquet(f"{tmp_path}/airplays.parquet")
        with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped"):
            stopped.setattr(plays, "upsert", stop_after)
            plays.maintain_hourly_station_plays(spark, str(tmp_path), root)
        got = plays.maintain_hourly_station_plays(spark, str(tmp_path), root)
    hour = F.timestamp_seconds(F.floor(F.col("epoch_s") / 3600) * 3600).alias("hour_start")
    assert sorted(got.collect()) == sorted(raw.groupBy("station", hour).agg(F.count("*"), F.count_distinct("epoch_s")).collect())
    assert not (tmp_path / "table/_checkpoint/state").exists()
