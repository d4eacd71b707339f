"""Shards of near-equal size, filled by packing vectors of bytes, tokens and rows.

Copies of a text form a group. Groups that weigh something in a shard are packed
one by one; the many light ones are packed in bundles, so the driver places a few
thousand items however large the corpus is. Among the shards with enough bytes left, an
item goes to the one whose free capacity has the highest dot product with the item's
own vector. A group is split only if no shard could hold it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from spinlog.llm import corpus

#: Shards of the corpus, and the packed items that an average shard is made of.
SHARDS, ITEMS_PER_SHARD = 24, 256
#: A group of copies larger than a shard is split into parts of about this share of a shard.
PART = 1 / 8
#: Bytes each row takes besides its text.
ROW_BYTES = 8
#: How much bytes, tokens and rows count in the dot product.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def pack(sizes: np.ndarray, n_bins: int, weights: np.ndarray = WEIGHTS) -> np.ndarray:
    """The bin of each item, by the dot product with what each bin has left.

    ``sizes`` has a row per item and a column per resource; the first one decides which
    bins have room, and the item with most of it comes first. If none has room, the item
    goes to the bin with most left. Ties go to the lowest bin.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * n_bins
    free, bins = np.ones((n_bins, sizes.shape[1])), np.zeros(len(sizes), int)
    for i in np.argsort(-share[:, 0], kind="stable"):
        room = free[:, 0] >= share[i, 0]
        bins[i] = np.argmax(np.where(room, free @ (weights * share[i]), -np.inf) if room.any() else free[:, 0])
        free[bins[i]] -= share[i]
    return bins


def assign_shards(docs: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, n_tokens, shard and slot of every row of ``docs``.

    Slots count from 0 without gaps within a shard. A null text has no bytes; rows
    with equal or null ids are placed one by one. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = corpus.kept(docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.size(F.split(text, " ")).cast("long").alias("n_tokens"),
        F.xxhash64(text).alias("_copies"),
        F.monotonically_increasing_id().alias("_row"),
    ))
    shard_size = (rows.agg(F.sum("size")).first()[0] or 0) / n_shards
    heavy = (rows.groupBy("_copies").agg(F.sum("size").alias("_size"))
             .where(F.col("_size") > shard_size / ITEMS_PER_SHARD)
             .select("_copies", F.when(F.col("_size") <= shard_size, 1).otherwise(
                 F.ceil(F.col("_size") / (shard_size * PART))).alias("_pieces")))
    # At most one heavy group for each item's worth of bytes, so this side is bounded.
    placed = rows.join(F.broadcast(heavy), "_copies", "left").withColumn("_item", F.when(
        F.col("_pieces").isNull(), F.pmod("_copies", F.lit(n_shards * ITEMS_PER_SHARD)),
    ).otherwise(F.xxhash64("_copies", F.pmod(F.xxhash64("_row"), "_pieces"))))
    items = placed.groupBy("_item").agg(
        F.sum("size"), F.sum("n_tokens"), F.count("*")).orderBy("_item").collect()
    shards = pack(np.array([r[1:] for r in items], dtype=float).reshape(-1, 3), n_shards)
    filled, table = [0] * n_shards, []
    for item, shard in zip(items, shards.tolist(), strict=True):
        table.append((item[0], shard, filled[shard]))
        filled[shard] += item[3]
    plan = spark.createDataFrame(table, "_item long, shard int, _before long")
    return (corpus.placed(placed, "_item", ["doc_id", "_row"]).join(F.broadcast(plan), "_item")
            .withColumn("slot", F.col("_before") + F.col("place"))
            .select("doc_id", "size", "text_crc32", "n_tokens", "shard", "slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; shards are near equal in bytes."""
    return assign_shards(corpus.read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "n_tokens")
