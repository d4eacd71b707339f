"""One name for every song, however the logs spell it.

Two spellings are the same song if artist and title are equal after trimming spaces,
lower-casing and composing accents (a letter and a separate accent become one letter).
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPELLING = ["artist", "title"]
FOLDED = ["_artist", "_title"]


def spellings(clean: DataFrame) -> DataFrame:
    """Every exact (artist, title) with its plays."""
    return clean.groupBy(*SPELLING).agg(F.count(F.lit(1)).alias("plays"))


def with_folded_names(rows: DataFrame) -> DataFrame:
    """Adds the form by which spellings compare.

    Built-in functions can't compose accents, so rows with letters outside ASCII pass
    through Python. ``rows`` is read twice and should be a written table.
    """
    def compose(batches):
        for batch in batches:
            for name in FOLDED:
                place = batch.schema.get_field_index(name)
                composed = [unicodedata.normalize("NFC", v) for v in batch.column(place).to_pylist()]
                batch = batch.set_column(place, name, pa.array(composed, pa.string()))
            yield batch

    folded = rows.withColumns({f: F.lower(F.btrim(F.col(c), F.lit(" "))) for f, c in zip(FOLDED, SPELLING)})
    plain = ~F.concat(*SPELLING).rlike(r"[^\x00-\x7F]")
    return folded.filter(plain).unionByName(folded.filter(~plain).mapInArrow(compose, folded.schema))


def song_spelling_map(spelled: DataFrame) -> DataFrame:
    """Every spelling with the song it stands for: the song's most played spelling, ties to the lowest."""
    folded = with_folded_names(spelled)
    most = F.min(F.struct((-F.col("plays")).alias("_rank"), *SPELLING)).alias("_most")
    songs = folded.groupBy(*FOLDED).agg(most, F.sum("plays").alias("song_plays"), F.count(F.lit(1)).alias("spellings"))
    return folded.join(songs, FOLDED).select(
        *SPELLING, "plays", F.col("_most.artist").alias("song_artist"), F.col("_most.title").alias("song_title"),
        "song_plays", "spellings")
