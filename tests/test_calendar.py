from pyspark.sql import functions as F

from spinlog.functions import calendar as cal
from spinlog.functions.rounding import round_ratio
from tests.helpers import epoch


def test_calendar_keys_are_utc_and_clock_hour_24(spark):
    e = epoch("2015-12-28 00:10")
    for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        row = spark.range(1).select(
            cal.utc_day(F.lit(e)).cast("string").alias("day"),
            cal.weekday_name(cal.utc_day(F.lit(e))).alias("wd"),
            cal.clock_hour(F.lit(e)).alias("k"),
            cal.week_start(cal.utc_day(F.lit(e))).cast("string").alias("week"),
            cal.hour_label(F.lit(e)).alias("label")).first()
        assert (row.day, row.wd, row.k, row.week, row.label) == \
            ("2015-12-28", "Monday", 24, "2015-12-28", "2015-12-28-00")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [(1, 8, 0, 0.0), (1, 2, 0, 1.0), (-1, 2, 0, -1.0), (201, 200, 2, 1.01), (1005, 1000, 2, 1.01),
             (1, 3, 2, 0.33), (2, 3, 1, 0.7), (5, 0, 1, None)]
    row = spark.range(1).select(*[round_ratio(F.lit(n), F.lit(d), k).alias(f"c{i}")
                                  for i, (n, d, k, _) in enumerate(cases)]).first()
    assert [row[f"c{i}"] for i in range(len(cases))] == [c[3] for c in cases]
