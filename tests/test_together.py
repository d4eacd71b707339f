"""Tasks stay small when tables grow: partitions follow the number of rows."""

import random

from pyspark.sql import functions as F

from spinlog.operators import together as tg
from spinlog.operators import upsert as up
from spinlog.plans import cleaning, overlap, rotation
from spinlog.sources.tables import AIRPLAYS
from spinlog.streaming import plays
from tests.helpers import airplays
from tests.test_plans import _plan


def _plays(spark, n=400):
    rnd = random.Random(5)
    return airplays(spark, [(rnd.choice("ABC"), 60 * i, 1, rnd.choice("ab"), rnd.choice("xyz")) for i in range(n)])


def test_more_rows_get_more_partitions_and_groups_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(tg, "ROWS_PER_TASK", 10)
    rows = spark.range(400).select((F.col("id") % 50).alias("k"))
    dealt = tg.together(rows, ["k"], 400)
    assert dealt.rdd.getNumPartitions() == 40
    places = dealt.withColumn("place", F.spark_partition_id()).groupBy("k").agg(
        F.count_distinct("place").alias("n"), F.count("*").alias("rows"))
    assert {(r.n, r.rows) for r in places.collect()} == {(1, 8)}


def test_a_large_merge_gets_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tg, "ROWS_PER_TASK", 10)
    rows = spark.range(400).select((F.col("id") % 4).alias("part"), F.col("id").alias("k"))
    merged = up.merge_in_place(rows, ["part", "k"], lambda r: r.distinct(), size=400)
    assert merged.rdd.getNumPartitions() > 8 and merged.count() == 400


def test_results_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    raw = _plays(spark)
    clean = cleaning.clean_plays(raw)
    jobs = [lambda: rotation.pair_gap_histogram(clean), lambda: rotation.pair_gap_histogram(clean, "any"),
            lambda: rotation.repeated_plays(clean), lambda: rotation.min_repeat_gap(clean),
            lambda: overlap.station_overlap(clean), lambda: cleaning.play_quality_report(raw)]
    few = [sorted(job().collect()) for job in jobs]
    monkeypatch.setattr(tg, "ROWS_PER_TASK", 20)
    assert all(few) and [sorted(job().collect()) for job in jobs] == few


def test_quality_report_moves_the_log_once(spark):
    plan = _plan(cleaning.play_quality_report(_plays(spark)))
    # Once to the slots, and once more the few rows of each station and month.
    assert plan.count("Exchange hashpartitioning") == 2


def test_a_backlog_is_one_batch(spark, tmp_path):
    _plays(spark, 70).repartition(70).write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/airplays.parquet")
    sizes = []
    plays.run_until_caught_up(plays.table_stream(spark, str(tmp_path), "airplays", AIRPLAYS), f"{tmp_path}/checkpoint",
                              lambda batch, _: sizes.append(batch.count()))
    assert sizes == [70]
