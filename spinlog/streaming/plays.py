"""Streams over the airplay log: the clean play table, hourly row counts and first airings.

The airplay log is read as a file stream in scrape order. No watermark is
set, because late rows (weeks after airing) must never be dropped; instead
the state lives in partitioned tables that each micro-batch updates in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.functions.calendar import hour_start, month_label, utc_day
from spinlog.operators.stages import is_committed, stage
from spinlog.operators.upsert import hash_bucket, recover, upsert
from spinlog.plans.novelty import first_plays
from spinlog.sources.tables import AIRPLAYS, NOTES_LINES
from spinlog.streaming.slots import (clean_from_slots, merge_into_slots, read_slots, slot_rows)

SONG = ["station", "artist", "title"]


def table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Read table ``name`` in ``data_dir``, one file or a folder of files, oldest files first.

    A run takes all waiting files as one batch. Any file may hold rows of every month, so
    with small batches a long backlog would write the whole table again for each of them.
    """
    return (spark.readStream.schema(schema)
            # As a pattern, the path may name a single file too.
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def run_until_caught_up(stream: DataFrame, checkpoint: str, handle, output_mode: str = "append"):
    """Process everything available now through ``handle(batch_df, batch_id)`` and stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def maintain_clean_plays(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Keep the slot table under ``root`` current with the airplay stream; return clean plays."""
    slots = f"{root}/slots"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_slots(spark, slots, batch)

    run_until_caught_up(table_stream(spark, data_dir, "airplays", AIRPLAYS),
                        f"{root}/_checkpoint", merge)
    return clean_from_slots(read_slots(spark, slots))


def maintain_hourly_station_plays(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Rows and distinct seconds per (station, UTC hour), revised as late rows arrive.

    The table itself holds what later rows need: each hour's row count and the seconds
    heard in it, at most 3,600. A micro-batch adds to the hours that it touches. These
    note the batch, so one that is redone after a stop isn't added twice.
    """
    table = f"{root}/hourly"
    stored = "station string, hour_start timestamp, rows bigint, seconds array<smallint>, _batch bigint, month string"
    hour = ["station", "hour_start", "month"]

    def added_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*hour).agg(
            F.sum("rows").alias("rows"), F.array_distinct(F.flatten(F.collect_list("seconds"))).alias("seconds"),
            F.max("_batch").alias("_batch"))

    def add(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, table):
            recover(spark, table)
            last = spark.read.schema(stored).parquet(table).agg(F.max("_batch")).first()[0]
            if last is not None and last >= batch_id:
                return
        second = F.pmod(F.col("epoch_s").cast("long"), F.lit(3600)).cast("smallint")
        heard = (batch.groupBy("station", hour_start("epoch_s").alias("hour_start"), second.alias("_second"))
                 .agg(F.count(F.lit(1)).alias("rows")))
        updates = heard.select(
            "station", "hour_start", "rows", F.array("_second").alias("seconds"), F.lit(batch_id).cast("long").alias("_batch"),
            month_label(utc_day(F.unix_timestamp("hour_start"))).alias("month"))
        upsert(spark, table, updates, ["station", "hour_start"], [], ["station", "month"], merge=added_up)

    run_until_caught_up(table_stream(spark, data_dir, "airplays", AIRPLAYS), f"{root}/_checkpoint", add)
    return spark.read.schema(stored).parquet(table).select(
        "station", "hour_start", "rows", F.size("seconds").cast("long").alias("distinct_seconds"))


def maintain_first_airings(spark: SparkSession, data_dir: str, root: str,
                           buckets: int = 16) -> DataFrame:
    """First airing per (station, song) from the airplay stream, corrected by late rows.

    A batch can add an earlier airing, and a late row that wins a slot can also
    remove a play, so each batch recomputes the first airings of exactly the
    songs whose slots it changed, from the slot table, and replaces them. The list
    of these songs is saved before the slots change, so a batch that is redone after
    a stop still knows which song had lost its slot.
    """
    slots, table = f"{root}/slots", f"{root}/first_airings"

    def merge(batch: DataFrame, batch_id: int) -> None:
        def affected() -> DataFrame:
            incoming = slot_rows(batch)
            songs = incoming.select(*SONG)
            if is_committed(spark, slots):
                touched = incoming.select("station", "epoch_s", "month").distinct()
                before = read_slots(spark, slots).join(touched, ["station", "epoch_s", "month"], "left_semi")
                songs = songs.unionByName(before.select(*SONG))
            return songs.distinct()

        songs = stage(spark, f"{root}/affected/{batch_id}", affected)
        merge_into_slots(spark, slots, batch)
        # Only the stations this batch touched are rescanned (a few station names
        # from the station dimension, used as a static partition filter).
        stations = [r[0] for r in songs.select("station").distinct().collect()]
        touched_slots = read_slots(spark, slots).filter(F.col("station").isin(stations))
        clean = clean_from_slots(touched_slots).join(songs, SONG, "left_semi")
        fresh = first_plays(clean).withColumn("_present", F.lit(True))
        # Touched songs with no clean play left get a tombstone row that removes them.
        keyed = songs.join(fresh, SONG, "left").select(
            *SONG, "first_epoch_s", "first_day",
            F.coalesce("_present", F.lit(False)).alias("_present"),
            F.lit(batch_id).cast("long").alias("_batch"),
            hash_bucket("artist", buckets).alias("bucket"))
        upsert(spark, table, keyed, SONG, ["_batch"], ["station", "bucket"], prefer="highest")

    run_until_caught_up(table_stream(spark, data_dir, "airplays", AIRPLAYS),
                        f"{root}/_checkpoint", merge)
    stored = "station string, artist string, title string, first_epoch_s bigint, first_day date, _present boolean, bucket int"
    return (spark.read.schema(stored).parquet(table).filter("_present")
            .select(*SONG, "first_epoch_s", "first_day"))


def maintain_note_word_counts(spark: SparkSession, data_dir: str, root: str,
                              buckets: int = 16) -> DataFrame:
    """Running occurrences of normalised words as show-note lines stream in."""
    from spinlog.functions.text import normalize, words
    table = f"{root}/word_counts"
    lines = table_stream(spark, data_dir, "notes_lines", NOTES_LINES)
    counts = (lines.select(F.explode(words(normalize(F.col("line")))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        updates = (batch.withColumn("bucket", hash_bucket("word", buckets))
                   .withColumn("_batch", F.lit(batch_id).cast("long")))
        upsert(spark, table, updates, ["word"], ["_batch"], ["bucket"], prefer="highest")

    run_until_caught_up(counts, f"{root}/_checkpoint", replace, "update")
    return spark.read.parquet(table).select("word", "occurrences")

