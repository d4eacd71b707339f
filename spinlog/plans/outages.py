"""Hours missing from a station's log, and the rows they probably cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.calendar import SECONDS_PER_HOUR


def _times(hour_of_day: int, first: Column, hours: Column) -> Column:
    """How often an hour of the day occurs among ``hours`` consecutive hours from ``first``."""
    wait = F.pmod(F.lit(hour_of_day) - first, F.lit(24))
    return F.floor((hours + 23 - wait) / 24)


def log_outage_report(airplays: DataFrame) -> DataFrame:
    """Longest runs of UTC hours without a log row: station, first_hour, hours and expected_rows.

    A station's log spans from its first row to the latest row of any station, so a log
    that stopped for good shows too. An hour is expected to bring the station's mean for
    that hour of the day. Empty hours are never listed one by one: rows are first counted
    per hour, and runs follow from the distance to the next hour with rows.
    """
    hour = F.floor(F.col("epoch_s") / SECONDS_PER_HOUR)
    logged = airplays.groupBy("station", hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_rows"))
    latest = airplays.agg(F.max(hour)).scalar()
    by_hour = [F.sum(F.when(F.pmod("_hour", F.lit(24)) == h, F.col("_rows"))).alias(f"_rows_{h}") for h in range(24)]
    spans = logged.groupBy("station").agg(F.min("_hour").alias("_begun"), *by_hour)

    following = F.lead("_hour").over(Window.partitionBy("station").orderBy("_hour"))
    runs = logged.select("station", (F.col("_hour") + 1).alias("_from"),
                         (F.coalesce(following, latest + 1) - F.col("_hour") - 1).alias("hours")).filter("hours > 0")
    begun, span = F.col("_begun"), latest - F.col("_begun") + 1
    expected = [F.coalesce(_times(h, F.col("_from"), F.col("hours")) * F.col(f"_rows_{h}").cast("double")
                           / F.nullif(_times(h, begun, span), F.lit(0)), F.lit(0.0)) for h in range(24)]
    return runs.join(spans, "station").select(
        "station", F.timestamp_seconds(F.col("_from") * SECONDS_PER_HOUR).alias("first_hour"), "hours",
        sum(expected[1:], expected[0]).alias("expected_rows"))
