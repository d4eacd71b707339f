"""Station-level views that use the station dimension table.

``stations`` is a small dimension (one row per broadcaster), so it is the
side broadcast in joins with plays; plays are aggregated per station before
they meet it wherever the result allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.operators.dedupe import keep_first
from spinlog.plans.rotation import daily_song_plays

def _song():
    return F.struct("artist", "title")


def plays_by_format(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Plays and stations per programming format; unknown stations form a null format."""
    per_station = clean.groupBy("station").agg(F.count(F.lit(1)).alias("plays"))
    fmt = F.broadcast(stations.select("station", "format"))
    return (per_station.join(fmt, "station", "left")
            .groupBy("format")
            .agg(F.sum("plays").alias("plays"), F.count_distinct("station").alias("stations")))


def local_time_check(airplays: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows per station whose printed calendar parts match epoch_s in station local time."""
    offsets = F.broadcast(stations.select("station", "utc_offset_min"))
    rows = airplays.join(offsets, "station", "left")
    local = F.col("epoch_s").cast("long") + F.col("utc_offset_min").cast("long") * 60
    local_day = F.date_from_unix_date(F.floor(local / 86400).cast("int"))
    agrees = ((F.col("year") == F.year(local_day)) & (F.col("month") == F.month(local_day))
              & (F.col("day") == F.dayofmonth(local_day))
              & (F.col("hour") == F.floor(F.pmod(local, F.lit(86400)) / 3600))
              & (F.col("minute") == F.floor(F.pmod(local, F.lit(3600)) / 60)))
    flag = F.coalesce(agrees, F.lit(False)).cast("long")
    return (rows.groupBy("station")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(flag).alias("agreeing"))
            .withColumn("disagreeing", F.col("rows") - F.col("agreeing")))


def station_report(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station in either input: volume, variety, rotation and top artist.

    Every measure derives from one aggregation of plays per (station, song,
    day), so the clean plays are scanned and shuffled once.
    """
    daily = daily_song_plays(clean)
    totals = daily.groupBy("station").agg(
        F.sum("plays").alias("plays"), F.count_distinct("artist", "title").alias("songs"),
        F.count_distinct("day").alias("active_days"),
        F.avg("plays").alias("mean_rotation"), F.max("plays").alias("max_daily_song_plays"))
    variety = (daily.groupBy("station", "day").agg(F.count(F.lit(1)).alias("_songs"))
               .groupBy("station").agg(F.avg("_songs").alias("avg_daily_songs")))
    artists = daily.groupBy("station", "artist").agg(F.sum("plays").alias("_plays"))
    top = keep_first(artists, ["station"], ["_plays", "artist"], descending=["_plays"]) \
        .select("station", F.col("artist").alias("top_artist"))
    measures = totals.join(variety, "station").join(top, "station")
    dims = stations.select("station", "name", "format")
    out = measures.join(dims, "station", "full")
    zero = F.lit(0).cast("long")
    return out.select(
        "station", "name", "format",
        F.coalesce("plays", zero).alias("plays"), F.coalesce("songs", zero).alias("songs"),
        F.coalesce("active_days", zero).alias("active_days"),
        (F.col("plays") / F.col("active_days")).alias("avg_daily_plays"),
        "avg_daily_songs", "mean_rotation",
        F.coalesce("max_daily_song_plays", zero).alias("max_daily_song_plays"),
        "top_artist")


def doubled_transmitters(stations: DataFrame) -> DataFrame:
    """One output per station: its transmitter count and twice that."""
    return stations.select("station", F.col("transmitters").alias("value"),
                           (F.col("transmitters") * 2).alias("doubled"))


def transmitter_square_pairs(stations: DataFrame) -> DataFrame:
    """Two outputs per station: the transmitter count and its square."""
    t = F.col("transmitters")
    pairs = F.array(F.struct(F.lit("value").alias("kind"), t.alias("number")),
                    F.struct(F.lit("square").alias("kind"), (t * t).alias("number")))
    return stations.select("station", F.explode(pairs).alias("_p")) \
        .select("station", "_p.kind", "_p.number")


def transmitter_value_summary(stations: DataFrame) -> DataFrame:
    """Distinct transmitter counts, their product and sum, the three largest and the
    counts of the two stations with the lowest codes. The bounded lists come from
    top-k scalar subqueries, never from gathering the whole column."""
    t = stations.select("station", "transmitters")
    top3 = (t.orderBy(F.col("transmitters").desc()).limit(3)
            .agg(F.sort_array(F.collect_list("transmitters"), asc=False)))
    first2 = (t.orderBy("station").limit(2)
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("station", "transmitters"))),
                               lambda s: s["transmitters"])))
    distinct = t.select("transmitters").distinct().agg(
        F.sort_array(F.collect_list("transmitters")))
    return t.agg(
        distinct.scalar().alias("distinct_values"),
        F.product("transmitters").alias("product"),
        F.sum("transmitters").alias("total"),
        top3.scalar().alias("top3"),
        first2.scalar().alias("first2"))


def stations_by_format(stations: DataFrame) -> DataFrame:
    """Per format: total transmitters and the sorted station codes."""
    return stations.groupBy("format").agg(
        F.sum("transmitters").cast("long").alias("transmitters"),
        F.sort_array(F.collect_list("station")).alias("stations"))
