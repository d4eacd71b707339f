"""Allow and block lists for page addresses, held in cascades of Bloom filters.

The first filter of a cascade encodes the listed keys. The keys of the corpus
that it accepts wrongly are encoded by the second filter, the listed keys that
this one accepts wrongly by the third, and so on until no key is mistaken. The
levels decide alternately, so membership is exact for every key of the corpus,
from a few bits per listed key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spinlog.llm import corpus
from spinlog.llm.word_hashes import mix

#: Host and path of addresses that are settled by rule.
ALLOW, BLOCK = ("example.net/en/", "org/fr/"), ("net/", "example.com/de/")
#: A host with one of these words between dots and hyphens is blocked unless a rule allows it.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Level:
    bits: np.ndarray
    n_hashes: int
    seed: int

    def positions(self, keys: np.ndarray) -> np.ndarray:
        steps = np.arange(self.n_hashes, dtype=np.uint64)[:, None] + np.uint64(self.seed << 8)
        return mix(keys[None, :] ^ mix(steps + np.uint64(1))) % np.uint64(len(self.bits))

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self.positions(keys)].all(axis=0)


def encode(keys: np.ndarray, error: float, seed: int) -> Level:
    """A Bloom filter of ``keys`` that accepts others at the rate ``error``."""
    n_hashes = max(1, round(-math.log2(error)))
    level = Level(np.zeros(max(64, math.ceil(len(keys) * n_hashes / math.log(2))), bool), n_hashes, seed)
    level.bits[level.positions(keys)] = True
    return level


@dataclass
class Cascade:
    levels: list[Level]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Exact for the keys of the corpus that the cascade was built for."""
        out, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            open_ = open_[level.accepts(keys[open_])]
            out[open_] = depth % 2 == 0
        return out


def deepen(first: Level, listed: np.ndarray, mistaken: np.ndarray) -> Cascade:
    """Adds levels until none of the listed and mistaken keys is judged wrongly."""
    levels, inside, outside = [first], listed, mistaken
    while len(outside):
        levels.append(encode(outside, 0.5, len(levels)))
        inside, outside = outside, inside[levels[-1].accepts(inside)]
    return Cascade(levels)


def digests(spark: SparkSession, keys: Iterable[str]) -> np.ndarray:
    """The keys as Spark hashes them."""
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select(F.xxhash64("k")).collect()
    return np.unique(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def build(spark: SparkSession, universe: DataFrame, lists: Sequence[Iterable[str]]) -> list[Cascade]:
    """One cascade for each list, exact for all of ``universe`` (one column of digests).

    One pass over the corpus finds the keys that the first levels mistake. Their
    error rate is set so that about as many keys are mistaken as are listed: what
    reaches the driver is bounded by the lists, which it holds anyway.
    """
    listed = [digests(spark, x) for x in lists]
    (key,) = universe.columns
    total = max(1, universe.agg(F.approx_count_distinct(key)).first()[0])
    firsts = [encode(x, min(0.5, max(1, len(x)) / (2 * total)), 0) for x in listed]

    def mistaken(batches):
        for pdf in batches:
            keys = np.unique(pdf[key].to_numpy(np.int64)).view(np.uint64)
            for i, (level, own) in enumerate(zip(firsts, listed, strict=True)):
                wrong = keys[level.accepts(keys)]
                wrong = wrong[~np.isin(wrong, own)]
                yield pd.DataFrame({"i": np.full(len(wrong), i, np.int32), "k": wrong.view(np.int64)})

    found = universe.mapInPandas(mistaken, "i int, k long").distinct().toPandas()
    return [deepen(first, own, found.k[found.i == i].to_numpy(np.int64).view(np.uint64))
            for i, (first, own) in enumerate(zip(firsts, listed, strict=True))]


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def rule_keys(host: Column, path: Column, path_lengths: Sequence[int], most_labels: int) -> Column:
    """Every rule of at most ``most_labels`` host labels that could fit the address, the longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.lit(most_labels), F.size(labels))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda x: x.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    ranked = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), False)
    return F.when(host == "", F.array().cast("array<string>")).otherwise(ranked["key"])


def judge(pages: DataFrame, allow: Sequence[str] = ALLOW, block: Sequence[str] = BLOCK,
          words: Sequence[str] = BLOCKED_WORDS) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    A rule ``domain/path`` fits the domain and its subdomains where the path starts
    with the rule's; the longest wins. Other pages are blocked if a word of the host
    is listed, and allowed if not. A null or malformed url has no host and is allowed.
    """
    spark = pages.sparkSession
    lengths = sorted({len(r) - r.index("/") for r in (*allow, *block)})
    host, path = address(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    most_labels = max((r[: r.index("/")].count(".") + 1 for r in (*allow, *block)), default=1)
    rules = rule_keys(F.col("host"), F.col("path"), lengths, most_labels)
    parts = F.transform(F.split("host", r"[.-]"), lambda w: F.concat(F.lit("word "), w))
    rows = rows.withColumn("_rules", rules).withColumn(
        "_keys", F.transform(F.concat("_rules", parts), lambda k: F.xxhash64(k)))
    universe = rows.select(F.explode("_keys").alias("key"))
    allowed, blocked = build(spark, universe, [allow, [*block, *(f"word {w}" for w in words)]])

    @F.pandas_udf("int")
    def first_hit(keys: pd.Series) -> pd.Series:
        """1-based place of the first listed key, negative if it is blocked; 0 if none is listed."""
        sizes = keys.map(len).to_numpy(int)
        flat = np.concatenate([*keys, np.empty(0, np.int64)]).astype(np.int64).view(np.uint64)
        unique, at = np.unique(flat, return_inverse=True)
        stop = blocked.contains(unique)
        sign = np.where(stop, -1, np.where(allowed.contains(unique), 1, 0))[at]
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        hits = np.flatnonzero(sign)
        rows_hit, first = np.unique(row[hits], return_index=True)
        out = np.zeros(len(sizes), np.int32)
        out[rows_hit] = (sign * place)[hits[first]]
        return pd.Series(out)

    at = F.abs("_hit")
    return rows.withColumn("_hit", first_hit("_keys")).select(
        "page_id", "host", "path",
        F.when((at > 0) & (at <= F.size("_rules")), F.try_element_at("_rules", at)).alias("rule"),
        F.when(F.col("_hit") < 0, "block").otherwise("allow").alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, by its address."""
    return judge(corpus.read(spark, data_dir, "pages"))
