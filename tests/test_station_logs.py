"""Logs kept one per station, combined into the airplay table. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from spinlog.jobs import playlog
from spinlog.sources.logs import combine_station_logs, station_logs
from spinlog.sources.tables import AIRPLAYS, SchemaMismatch
from tests.helpers import airplays, epoch

DAY = epoch("2016-05-02 10:00")


@pytest.fixture
def log(spark, tmp_path):
    """Writes a log and returns its path."""
    def write(name, rows, change=lambda df: df):
        path = str(tmp_path / name)
        change(airplays(spark, [("", *r) for r in rows]).drop("station")).coalesce(1).write.parquet(path)
        return path
    return write


def test_every_row_comes_back_with_its_station(spark, tmp_path, log):
    twice = (DAY, 1, "a", "x")
    logs = [("007", log("one", [twice, twice, (DAY + 1, 2, None, "")])),
            ("7", log("two logs", [(DAY, 3, "b", "y")], lambda df: df.select(*reversed(df.columns)))),
            ("kq", log("three", [(DAY, 4, "c", "z")])), ("KQ", log("four", [(DAY, 5, "d", "z")])),
            ("kq", log("five", [(DAY + 7, 6, "c", "z")])), ("idle", log("six", []))]
    folder = str(tmp_path / "radio")
    got = combine_station_logs(spark, logs, f"{folder}/airplays.parquet")
    assert got.columns == AIRPLAYS.names
    assert sorted((r.station, r.human_date, r.artist or "-", r.title) for r in got.collect()) == [
        ("007", 1, "a", "x"), ("007", 1, "a", "x"), ("007", 2, "-", ""), ("7", 3, "b", "y"), ("KQ", 5, "d", "z"),
        ("kq", 4, "c", "z"), ("kq", 6, "c", "z")]
    # The saved table is the input of the jobs over plays.
    assert {r.station: r.plays for r in playlog.station_totals(spark, folder).collect()} == {"007": 1, "7": 1, "KQ": 1, "kq": 2}


@pytest.mark.parametrize("change", [
    lambda df: df.drop("title"), lambda df: df.withColumn("epoch_s", F.col("epoch_s").cast("long")),
    lambda df: df.withColumnRenamed("artist", "performer")])
def test_a_log_of_another_shape_fails(spark, log, change):
    logs = [("A", log("good", [(DAY, 1, "a", "x")])), ("B", log("bad", [(DAY, 1, "a", "x")], change))]
    with pytest.raises(SchemaMismatch, match="bad"):
        station_logs(spark, logs)


def test_a_log_whose_files_disagree_fails(spark, log):
    path = log("mixed", [(DAY, 1, "a", "x")])
    spark.read.parquet(path).withColumn("minute", F.lit("five")).write.mode("append").parquet(path)
    with pytest.raises(Exception, match="minute"):
        station_logs(spark, [("A", path)])


def test_no_logs(spark):
    assert station_logs(spark, []).count() == 0
