"""Overlap between stations' catalogues, and each song's or artist's reach.

Songs compare by lower-cased artist and title here. Station-pair overlap never
joins play to play or song to song: each song is reduced to the sorted set of
stations that aired it, songs are counted per distinct station set, and only
those few sets are expanded into station pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.rounding import round_ratio
from spinlog.operators.together import together
from spinlog.operators.topk import top_k

LC_SONG = ["artist_lc", "title_lc"]


def lower_songs(clean: DataFrame) -> DataFrame:
    """Distinct (station, lower-cased artist, lower-cased title)."""
    return clean.select("station", F.lower("artist").alias("artist_lc"),
                        F.lower("title").alias("title_lc")).distinct()


def catalogue_sizes(songs: DataFrame) -> DataFrame:
    return songs.groupBy("station").agg(F.count(F.lit(1)).alias("songs"))


def station_overlap(clean: DataFrame) -> DataFrame:
    """Shared lower-cased songs per station pair and the share of each catalogue."""
    plays = clean.select("station", F.lower("artist").alias("artist_lc"), F.lower("title").alias("title_lc"))
    songs = together(plays, LC_SONG, clean.count()).distinct()
    sets = (songs.groupBy(*LC_SONG).agg(F.sort_array(F.collect_set("station")).alias("_set"))
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_n")))
    # Two steps, so that no row holds more than one entry per station.
    firsts = sets.select(F.posexplode("_set").alias("_i", "station_a"), "_set", "_n")
    pairs = (firsts.select("station_a", F.explode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("station_b"), "_n")
             .groupBy("station_a", "station_b").agg(F.sum("_n").alias("shared_songs")))
    # A station's catalogue is counted from the same sets, so the plays are read and moved once.
    sizes = (sets.select(F.explode("_set").alias("station"), "_n")
             .groupBy("station").agg(F.sum("_n").alias("songs")))
    sa = sizes.select(F.col("station").alias("station_a"), F.col("songs").alias("songs_a"))
    sb = sizes.select(F.col("station").alias("station_b"), F.col("songs").alias("songs_b"))
    out = pairs.join(sa, "station_a").join(sb, "station_b")
    return out.select(
        "station_a", "station_b", "shared_songs", "songs_a", "songs_b",
        round_ratio(F.col("shared_songs") * 100, F.col("songs_a")).cast("long").alias("pct_a"),
        round_ratio(F.col("shared_songs") * 100, F.col("songs_b")).cast("long").alias("pct_b"))


def shared_songs(clean: DataFrame, station: str = "KQZX") -> DataFrame:
    """Songs ``station`` shares with each other station, with both catalogue sizes."""
    songs = lower_songs(clean)
    sizes = catalogue_sizes(songs)
    mine = songs.filter(F.col("station") == station).select(*LC_SONG)
    others = songs.filter(F.col("station") != station) \
        .withColumnRenamed("station", "other_station")
    both = others.join(mine, LC_SONG, "left_semi")
    # The chosen station's size is one value: a scalar subquery, not a join.
    own_size = sizes.filter(F.col("station") == station).select("songs").scalar()
    other_size = sizes.select(F.col("station").alias("other_station"),
                              F.col("songs").alias("songs_other"))
    return (both.join(other_size, "other_station")
            .select(F.lit(station).alias("station"), "other_station", *LC_SONG,
                    own_size.alias("songs_station"), "songs_other"))


def widest_reach(clean: DataFrame) -> DataFrame:
    """Lower-cased songs aired by the greatest number of stations, ties included."""
    reach = (clean.groupBy(F.lower("artist").alias("artist_lc"), F.lower("title").alias("title_lc"))
             .agg(F.count_distinct("station").alias("stations"), F.count(F.lit(1)).alias("plays")))
    top = reach.agg(F.max("stations").alias("stations"))
    return reach.join(F.broadcast(top), "stations").select(*LC_SONG, "stations", "plays")


def artist_reach(clean: DataFrame) -> DataFrame:
    """Per lower-cased artist: stations, plays, distinct lower-cased titles, first and last day."""
    return clean.groupBy(F.lower("artist").alias("artist_lc")).agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.lower("title")).alias("songs"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def _best_unheard(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that scores songs for all stations at once and keeps each station's ``k`` best unheard ones."""
    def best(songs: pa.Table, weights: pa.Table) -> pa.Table:
        stations = pa.array(sorted(set(weights["_to"].to_pylist())), pa.string())
        n = len(stations)

        def places(names: pa.ChunkedArray | pa.Array) -> np.ndarray:
            return pc.fill_null(pc.index_in(names, stations), n).to_numpy(zero_copy_only=False)

        weight = np.zeros((n, n))
        weight[places(weights["station"]), places(weights["_to"])] = weights["_weight"].to_numpy()
        # In the order of names, so that of equal scores the first is the lower one.
        songs = songs.sort_by([(c, "ascending") for c in LC_SONG])
        found, step = [], max(1, 2_000_000 // max(n, 1))
        for start in range(0, songs.num_rows if n else 0, step):
            part = songs.slice(start, step)
            aired = part["_aired"].combine_chunks()
            reach = pc.list_value_length(aired).to_numpy(zero_copy_only=False)
            each = aired.flatten()
            plays = np.zeros((part.num_rows, n + 1))
            plays[np.repeat(np.arange(part.num_rows), reach), places(each.field("station"))] = each.field("plays").to_numpy()
            plays = plays[:, :n]
            score = np.where(plays > 0, 0, plays @ weight).T
            least = np.partition(score, -min(k, part.num_rows), axis=1)[:, -min(k, part.num_rows), None]
            to, song = np.nonzero((score > 0) & (score >= least))
            order = np.lexsort((song, -score[to, song], to))
            to, song = to[order], song[order]
            kept = np.arange(len(to)) - np.searchsorted(to, to) < k
            to, song = to[kept], song[kept]
            found.append(pa.table({
                "station": stations.take(pa.array(to)), **{c: part[c].take(pa.array(song)) for c in LC_SONG},
                "score": score[to, song].astype("int64"), "stations": reach[song].astype("int64")}))
        return pa.concat_tables(found) if found else _SUGGESTED.empty_table()

    return best


_SUGGESTED = pa.schema([("station", pa.string()), ("artist_lc", pa.string()), ("title_lc", pa.string()),
                        ("score", pa.int64()), ("stations", pa.int64())])
PLAYS_PER_PART = 1_000_000


def song_suggestions(clean: DataFrame, k: int = 10) -> DataFrame:
    """Each station's ``k`` best songs among those that it has never aired.

    Every other station votes with its plays of a song, weighted by the percentage of its
    catalogue that the station airs too. Songs are dealt into parts that grow in number
    with the log. Each part multiplies its songs' plays by the table of weights and hands
    on only its best songs, so no row per song and pair of stations is ever made.
    """
    parts = clean.count() // PLAYS_PER_PART + 1
    overlap = station_overlap(clean)
    weights = (overlap.select(F.col("station_a").alias("_to"), F.col("station_b").alias("station"), F.col("pct_b").alias("_weight"))
               .unionByName(overlap.select(F.col("station_b").alias("_to"), F.col("station_a").alias("station"),
                                           F.col("pct_a").alias("_weight"))))
    plays = (clean.groupBy("station", F.lower("artist").alias("artist_lc"), F.lower("title").alias("title_lc"))
             .agg(F.count(F.lit(1)).alias("plays")))
    songs = (plays.groupBy(*LC_SONG).agg(F.collect_list(F.struct("station", "plays")).alias("_aired"))
             .withColumn("_part", F.pmod(F.xxhash64(*LC_SONG), F.lit(parts))))
    everywhere = weights.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    votes = songs.groupBy("_part").cogroup(everywhere.groupBy("_part")).applyInArrow(
        _best_unheard(k), "station string, artist_lc string, title_lc string, score bigint, stations bigint")
    best = top_k(votes, ["station"], [F.col("score").desc(), *LC_SONG], k)
    return best.select("station", "rank", *LC_SONG, "score", "stations")
