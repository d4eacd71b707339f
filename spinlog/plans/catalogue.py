"""Catalogue enrichment: chart songs matched to search results, audio features and artists.

Response tables hold one row per fetch attempt with a raw JSON body. Only
status-200 bodies that are valid JSON are usable, and for each key the latest
usable fetch wins. Responses are reduced to chart keys before any JSON is parsed, so
bodies of songs outside the charts are never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.calendar import utc_hour
from spinlog.operators.dedupe import keep_last
from spinlog.sources.responses import (ARTIST_BODY, AUDIO_FEATURES, FEATURE_BODY, SEARCH_BODY,
                                       is_valid, parse_body)

MATCH_COLUMNS = ["station", "rank", "artist", "title", "track_id", "track_uri", "track_name",
                 "artist_id", "hits"]
FEATURE_COLUMNS = ["track_id", "fetched_at", *AUDIO_FEATURES, "duration_ms", "key", "mode"]
ARTIST_COLUMNS = ["artist_id", "fetched_at", "name", "popularity", "genres", "followers"]
ENRICHED_COLUMNS = ["station", "chart_rank", "artist", "title", "track_id", "track_name",
                    "artist_id", "artist_name", "popularity", "genres", "energy",
                    "danceability", "acousticness", "liveness", "valence", "loudness",
                    "instrumentalness", "tempo", "duration_ms"]


def search_key(artist: F.Column, title: F.Column) -> F.Column:
    """The catalogue search key: artist, two spaces, title, exactly as spelled."""
    return F.concat(artist, F.lit("  "), title)


def latest_search_results(responses: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Latest usable search response per search_key (ties to the higher response_id).

    ``keys`` (one ``search_key`` column) restricts parsing to keys that matter.
    """
    ok = responses.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    if keys is not None:
        ok = ok.join(keys, "search_key", "left_semi")
    parsed = ok.select("search_key", "fetched_at", "response_id",
                       parse_body(F.col("body"), SEARCH_BODY).alias("_b"))
    usable = parsed.filter(is_valid(F.col("_b"))).select(
        "search_key", "fetched_at", "response_id", F.col("_b.tracks.items").alias("items"))
    return keep_last(usable, ["search_key"], ["fetched_at", "response_id"])


def match_tracks(chart: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per chart entry with its first search hit; failed lookups keep null fields.

    Adds ``response_id`` (null when no usable response exists) for coverage checks.
    """
    entries = chart.select("station", "rank", "artist", "title",
                           search_key(F.col("artist"), F.col("title")).alias("search_key"))
    keys = entries.select("search_key").distinct()
    results = latest_search_results(responses, keys)
    first = F.get(F.col("items"), 0)
    return (entries.join(results, "search_key", "left")
            .select("station", "rank", "artist", "title",
                    first["id"].alias("track_id"), first["uri"].alias("track_uri"),
                    first["name"].alias("track_name"),
                    F.get(first["artists"], 0)["id"].alias("artist_id"),
                    F.when(F.col("items").isNotNull(), F.size("items")).alias("hits"),
                    "response_id"))


def latest_audio_features(responses: DataFrame) -> DataFrame:
    """One feature record per track_id: its latest fetch with a valid body and id."""
    parsed = responses.select("track_id", "fetched_at",
                              parse_body(F.col("body"), FEATURE_BODY).alias("_b"))
    valid = parsed.filter(is_valid(F.col("_b")) & F.col("_b.id").isNotNull())
    rows = valid.select("track_id", "fetched_at",
                        *[F.col(f"_b.{c}").alias(c) for c in FEATURE_COLUMNS[2:]])
    return keep_last(rows, ["track_id"], ["fetched_at"])


def latest_artists(responses: DataFrame) -> DataFrame:
    """One artist record per artist_id: its latest fetch with a valid body and id."""
    parsed = responses.select("artist_id", "fetched_at",
                              parse_body(F.col("body"), ARTIST_BODY).alias("_b"))
    valid = parsed.filter(is_valid(F.col("_b")) & F.col("_b.id").isNotNull())
    rows = valid.select("artist_id", "fetched_at", F.col("_b.name").alias("name"),
                        F.col("_b.popularity").alias("popularity"),
                        F.col("_b.genres").alias("genres"),
                        F.col("_b.followers.total").alias("followers"))
    return keep_last(rows, ["artist_id"], ["fetched_at"])


def enrich_tracks(matches: DataFrame, features: DataFrame, artists: DataFrame) -> DataFrame:
    """Chart entries with a track, a feature record and an artist record (inner joins)."""
    m = matches.filter(F.col("track_id").isNotNull() & F.col("artist_id").isNotNull())
    feats = features.select("track_id", *AUDIO_FEATURES, "duration_ms")
    arts = artists.select("artist_id", F.col("name").alias("artist_name"), "popularity", "genres")
    joined = m.join(feats, "track_id").join(arts, "artist_id")
    return joined.select(F.col("station"), F.col("rank").alias("chart_rank"), *ENRICHED_COLUMNS[2:])


def playlist(matches: DataFrame) -> DataFrame:
    """Catalogue URI of each matched chart entry, duplicates kept."""
    return (matches.filter(F.col("track_uri").isNotNull())
            .select("station", F.col("rank").alias("chart_rank"), F.col("track_uri").alias("uri")))


def chart_match_rate(matches: DataFrame, features: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per station, chart entries surviving each enrichment stage."""
    has_features = features.select("track_id", F.lit(True).alias("_f"))
    stages = matches.join(has_features, "track_id", "left").groupBy("station").agg(
        F.count(F.lit(1)).alias("chart_entries"),
        F.count("response_id").alias("searched"),
        F.count("track_id").alias("matched"),
        F.count("_f").alias("with_features"))
    done = enriched.groupBy("station").agg(F.count(F.lit(1)).alias("enriched"))
    return (stages.join(done, "station", "left")
            .select("station", "chart_entries", "searched", "matched", "with_features",
                    F.coalesce("enriched", F.lit(0).cast("long")).alias("enriched")))


def refetch_gaps(responses: DataFrame) -> DataFrame:
    """Per search key: attempts, failures before the first usable response and the delay until it."""
    body = parse_body(F.col("body"), SEARCH_BODY)
    usable = F.coalesce((F.col("http_status") == 200) & is_valid(body), F.lit(False))
    tries = responses.select("search_key", "fetched_at", "response_id", usable.alias("_ok"))
    place = F.struct("fetched_at", "response_id")
    first = tries.groupBy("search_key").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("fetched_at").alias("_begun"),
        F.min(F.when(F.col("_ok"), place)).alias("_first"))
    earlier = (tries.join(first.select("search_key", "_first"), "search_key")
               .filter(F.col("_first").isNull() | (place < F.col("_first")))
               .groupBy("search_key").agg(F.count(F.lit(1)).alias("_failures")))
    found = F.col("_first.fetched_at")
    micros = F.unix_micros(found) - F.unix_micros("_begun")
    return first.join(earlier, "search_key", "left").select(
        "search_key", "attempts", F.coalesce("_failures", F.lit(0).cast("long")).alias("failures"),
        found.alias("first_usable_at"), (micros / 1e6).alias("delay_s"))


SOUND = ["tempo", "danceability", "energy", "valence"]


def hourly_sound_profile(clean: DataFrame, responses: DataFrame, features: DataFrame) -> DataFrame:
    """Per station and UTC hour: plays, plays with known audio features, and those features' means.

    Some logs print upper case, so songs and search keys compare by lower case, and the
    latest usable response to any spelling counts. Plays are counted per hour and song
    before they meet the catalogue, so a hot song brings one row per station and hour.
    """
    key = F.lower(search_key(F.col("artist"), F.col("title"))).alias("search_key")
    songs = (clean.groupBy("station", utc_hour("epoch_s").alias("hour"), key)
             .agg(F.count(F.lit(1)).alias("_n")))
    results = latest_search_results(responses.withColumn("search_key", F.lower("search_key")))
    tracks = results.select("search_key", F.get(F.col("items"), 0)["id"].alias("track_id"))
    known = features.select("track_id", *SOUND, F.lit(True).alias("_known"))
    plays = songs.join(tracks, "search_key", "left").join(known, "track_id", "left")
    n = F.col("_n")
    return plays.groupBy("station", "hour").agg(
        F.sum(n).alias("plays"), F.sum(F.when(F.col("_known"), n).otherwise(0)).alias("described"),
        *[F.try_divide(F.sum(n * F.col(c)), F.sum(F.when(F.col(c).isNotNull(), n)).cast("double")).alias(c)
          for c in SOUND])


def fetch_backlog(clean: DataFrame, responses: DataFrame, features: DataFrame, artists: DataFrame) -> DataFrame:
    """Catalogue lookups that are still missing, with the plays behind each: kind, ref and plays.

    A song without a usable search response needs a 'search' for its key. Otherwise its
    first hit needs 'features' and the hit's first artist an 'artist' record, if there
    is none. A usable response without a hit is an answer and needs nothing.
    """
    songs = (clean.groupBy(search_key(F.col("artist"), F.col("title")).alias("search_key"))
             .agg(F.count(F.lit(1)).alias("plays")))
    results = latest_search_results(responses)
    first = F.get(F.col("items"), 0)

    def lookup(kind: str, ref: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), ref.alias("ref"))

    # The search key of a song that was answered is null, like the ids of one that was not.
    needs = F.array(lookup("search", F.when(F.col("response_id").isNull(), F.col("search_key"))),
                    lookup("features", first["id"]), lookup("artist", F.get(first["artists"], 0)["id"]))
    wanted = (songs.join(results, "search_key", "left").select(F.explode(needs).alias("_need"), "plays")
              .select("_need.*", "plays").filter(F.col("ref").isNotNull())
              .groupBy("kind", "ref").agg(F.sum("plays").alias("plays")))
    held = (features.select(F.lit("features").alias("kind"), F.col("track_id").alias("ref"))
            .unionByName(artists.select(F.lit("artist").alias("kind"), F.col("artist_id").alias("ref"))))
    return wanted.join(held, ["kind", "ref"], "left_anti")


def match_audit(clean: DataFrame, responses: DataFrame) -> DataFrame:
    """For every song played that the catalogue has hits for: the first hit, and the first one that is that song.

    A hit is right if it has the song's title, perhaps with an edition suffix such as
    ' - Remastered', and one of its artists has the artist's name. Case and surrounding
    spaces don't matter.
    """
    def plain(name: F.Column) -> F.Column:
        return F.lower(F.btrim(name, F.lit(" ")))

    def right(hit: F.Column) -> F.Column:
        name = plain(hit["name"])
        titled = (name == F.col("_title")) | F.startswith(name, F.concat("_title", F.lit(" - ")))
        return F.coalesce(titled & F.exists(hit["artists"], lambda a: plain(a["name"]) == F.col("_artist")), F.lit(False))

    songs = clean.groupBy("artist", "title").agg(F.count(F.lit(1)).alias("plays"))
    songs = songs.withColumns({"search_key": search_key(F.col("artist"), F.col("title")),
                               "_artist": plain(F.col("artist")), "_title": plain(F.col("title"))})
    found = songs.join(latest_search_results(responses).filter(F.size("items") > 0), "search_key")
    # 1-based, 0 if no hit is right.
    place = F.array_position(F.transform("items", right), F.lit(True)).cast("int")
    found = found.withColumn("_place", F.nullif(place, F.lit(0)))
    return found.select("artist", "title", "plays", F.size("items").alias("hits"),
                        F.get("items", F.lit(0))["id"].alias("first_track_id"), (F.col("_place") - 1).alias("right_position"),
                        F.get("items", F.col("_place") - 1)["id"].alias("right_track_id"))


def playlist_updates(charted: DataFrame, responses: DataFrame) -> DataFrame:
    """Tracks that enter ('add') or leave ('remove') each station's chart playlist, month by month.

    ``charted`` holds the songs of every month's chart (see ``charts.charts_to_date``).
    """
    songs = charted.select("station", "month_number", search_key(F.col("artist"), F.col("title")).alias("search_key"))
    found = latest_search_results(responses).select("search_key", F.get("items", F.lit(0))["uri"].alias("uri"))
    listed = songs.join(found.filter("uri IS NOT NULL"), "search_key").select("station", "uri", "month_number").distinct()
    months, month = Window.partitionBy("station", "uri").orderBy("month_number"), F.col("month_number")

    def change(stays: F.Column, number: F.Column, action: str) -> F.Column:
        return F.when(~F.coalesce(stays, F.lit(False)), F.struct(number.alias("_number"), F.lit(action).alias("action")))

    listed = listed.withColumns({"_earlier": F.lag(month).over(months), "_later": F.lead(month).over(months)})
    changes = listed.select("station", "uri", F.explode(F.array(
        change(F.col("_earlier") == month - 1, month, "add"),
        change(F.col("_later") == month + 1, month + 1, "remove"))).alias("_change"))
    # What is still listed in the last month hasn't left.
    number, last = F.col("_change._number"), charted.agg(F.max(month)).scalar()
    label = F.date_format(F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1)), "yyyy-MM")
    return changes.filter(number <= last).select("station", label.alias("month"), "uri", "_change.action")
