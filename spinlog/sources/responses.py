"""Declared schemas of catalogue JSON response bodies, and a parser that tells
invalid JSON apart from valid but empty bodies.

Bodies are parsed with ``from_json`` against a declared schema that carries a
corrupt-record column. A body that is not valid JSON (for example one cut off
in transfer) fills only that column; ``{}`` parses to a record of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_body"

_ARTIST_REF = T.StructType([T.StructField("id", T.StringType()),
                            T.StructField("name", T.StringType())])

_TRACK_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(_ARTIST_REF)),
    T.StructField("popularity", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
])

SEARCH_BODY = T.StructType([
    T.StructField("tracks", T.StructType([
        T.StructField("items", T.ArrayType(_TRACK_ITEM)),
        T.StructField("total", T.LongType()),
    ])),
    T.StructField(CORRUPT, T.StringType()),
])

AUDIO_FEATURES = ["danceability", "energy", "acousticness", "liveness", "valence", "loudness",
                  "instrumentalness", "tempo"]

FEATURE_BODY = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("uri", T.StringType()),
     T.StructField("type", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in AUDIO_FEATURES]
    + [T.StructField("duration_ms", T.LongType()), T.StructField("key", T.LongType()),
       T.StructField("mode", T.LongType()), T.StructField(CORRUPT, T.StringType())])

ARTIST_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
    T.StructField(CORRUPT, T.StringType()),
])


def parse_body(body: Column, schema: T.StructType) -> Column:
    """Parse a JSON string; invalid JSON sets only the corrupt-record field."""
    return F.from_json(body, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_valid(parsed: Column) -> Column:
    """True for a parsed body that was present and valid JSON."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()
