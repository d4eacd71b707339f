"""Artists named in show notes, and how their airplay changes around the note."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.text import normalize, words

WEEK = 7 * 86_400


def _name(artist: Column) -> Column:
    """An artist's words joined by single spaces; empty if there are none."""
    return F.array_join(words(normalize(artist)), " ")


def artists_in_notes(lines: DataFrame, names: DataFrame) -> DataFrame:
    """One row per note and artist whose words stand side by side in one of its lines.

    ``names`` holds distinct names in its column ``artist``. Lines are cut into phrases
    of those lengths only that names have, and looked up by equality.
    """
    # A handful of numbers: names have few different lengths.
    lengths = F.array(*[F.lit(r[0]) for r in names.select(F.size(F.split("artist", " "))).distinct().collect()]).cast("array<int>")
    lines = lines.select("station", "note_id", "posted_at", words(normalize(F.col("line"))).alias("_words"))
    size = F.size("_words")

    def phrases(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("_words", i, n), " "))

    fitting = F.filter(lengths, lambda n: n <= size)
    found = lines.select("station", "note_id", "posted_at",
                         F.explode(F.array_distinct(F.flatten(F.transform(fitting, phrases)))).alias("artist"))
    return found.join(names, "artist", "left_semi").distinct()


def note_artist_mentions(lines: DataFrame, clean: DataFrame, span: int = WEEK) -> DataFrame:
    """Per station and artist: notes that mention the artist, and plays in the ``span`` seconds before and after them.

    Time is cut into periods of ``span`` seconds. The plays around a note then follow from
    running counts in its own period and its two neighbours, so no note is paired with plays.
    """
    names = clean.select("artist").distinct().select(_name(F.col("artist")).alias("artist")).filter("artist != ''").distinct()
    # Plays have whole seconds, so a note within a second counts from the next one.
    posted = F.ceil(F.unix_micros("posted_at") / 1_000_000)
    notes = (artists_in_notes(lines, names).groupBy("station", "artist", posted.alias("_second"))
             .agg(F.count(F.lit(1)).alias("_notes")))
    plays = (clean.select("station", _name(F.col("artist")).alias("artist"), F.col("epoch_s").alias("_second"))
             .join(notes.select("station", "artist").distinct(), ["station", "artist"], "left_semi"))

    period, place = F.floor(F.col("_second") / span), F.pmod("_second", F.lit(span)).alias("_place")
    asked = notes.select("station", "artist", "_notes", place, F.lit(0).alias("_plays"), period.alias("_own"),
                         F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_side"))
    asked = asked.withColumn("_period", F.col("_own") + F.col("_side")).drop("_own")
    aired = plays.select("station", "artist", place, F.lit(1).alias("_plays"), period.alias("_period"))

    # A note comes before a play of the same second, which thus counts as after it.
    whole = Window.partitionBy("station", "artist", "_period")
    so_far = whole.orderBy("_place", "_plays").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = asked.unionByName(aired, allowMissingColumns=True).select(
        "station", "artist", "_notes", "_side", F.sum("_plays").over(so_far).alias("_earlier"),
        F.sum("_plays").over(whole).alias("_all")).filter(F.col("_side").isNotNull())
    side, n, earlier, later = F.col("_side"), F.col("_notes"), F.col("_earlier"), F.col("_all") - F.col("_earlier")
    return counted.groupBy("station", "artist").agg(
        F.sum(F.when(side == 0, n)).alias("notes"),
        F.sum(F.when(side == -1, later * n).when(side == 0, earlier * n).otherwise(0)).alias("plays_before"),
        F.sum(F.when(side == 0, later * n).when(side == 1, earlier * n).otherwise(0)).alias("plays_after"))
