"""Upsert into a partitioned Parquet table without a table format.

Only the partitions that the new rows touch are read, merged and rewritten. The
merged partitions are first written completely to a folder beside the table, then
put in place by Spark's dynamic partition overwrite. If a run stops in between,
the next one puts them in place again before it does anything else, so no old row
is lost. Merging the same rows twice leaves the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.operators.dedupe import keep_first, keep_last
from spinlog.operators.stages import is_committed
from spinlog.operators.together import partitions_for


_WRITE, _PARTITIONS, _KEYS = "_write_id", "_partitioned_by", "_sorted_by"


def hash_bucket(col: str, buckets: int) -> F.Column:
    """A stable partition bucket 0..buckets-1 for a key column."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def merge_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
               prefer: str) -> DataFrame:
    if prefer == "lowest":
        return keep_first(rows, keys, order)
    if prefer == "highest":
        return keep_last(rows, keys, order)
    raise ValueError(f"prefer must be 'lowest' or 'highest', not {prefer!r}")


def _place(partition_by: Sequence[str], keys: Sequence[str]) -> list[str]:
    """The columns by which the table is laid out: its partitions, then the keys within them."""
    return [*partition_by, *(k for k in keys if k not in partition_by)]


def _laid_out(rows: DataFrame, partition_by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One file for a small partition and several for a large one, each sorted by key to let readers skip rows."""
    return rows.hint("rebalance", *partition_by).sortWithinPartitions(*_place(partition_by, keys))


def merge_in_place(rows: DataFrame, place: Sequence[str], choose: Callable[[DataFrame], DataFrame],
                   size: int = 0) -> DataFrame:
    """``choose`` applied to rows that were moved once, to where the layout ``place`` puts them.

    ``size`` is the number of rows, if known; many rows are then dealt to more tasks.
    """
    moved = rows.repartitionByRange(*partitions_for(rows.sparkSession, size), *place)
    return choose(moved).sortWithinPartitions(*place)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
           order: Sequence[str], partition_by: Sequence[str], prefer: str = "highest",
           merge: Callable[[DataFrame], DataFrame] | None = None, size: int = 0) -> None:
    """Merge ``updates`` into the table at ``path``: per key the preferred row wins.

    ``updates`` must carry the table's columns, including ``partition_by``, which the
    keys must determine. ``merge`` may replace the default keep-one-row-per-key rule.
    ``size`` is the number of updates; tables of many rows need it to keep tasks small.

    Rows are moved once, to where the table's layout puts them. A key's rows meet there
    and are merged in passing, so a first load neither sorts nor moves them twice.
    """
    place = _place(partition_by, keys)
    choose = merge or (lambda rows: merge_rows(rows, place, order, prefer))
    if not is_committed(spark, path):
        merge_in_place(updates, place, choose, size).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    recover(spark, path)
    existing = spark.read.schema(updates.schema).parquet(path).select(*updates.columns)
    touched = updates.select(*partition_by).distinct()
    # Months or buckets: a short list, which lets Spark skip all other partitions.
    last = partition_by[-1]
    values = [r[0] for r in touched.select(last).distinct().collect()]
    wanted = F.col(last).isin([v for v in values if v is not None])
    existing = existing.filter(wanted | F.col(last).isNull() if None in values else wanted)
    size += existing.count() if size else 0
    same = [existing[c].eqNullSafe(touched[c]) for c in partition_by]
    merged = merge_in_place(existing.join(touched, same, "left_semi").unionByName(updates), place, choose, size)
    (merged.withColumns({_WRITE: F.lit(uuid.uuid4().hex), _PARTITIONS: F.lit(",".join(partition_by)),
                         _KEYS: F.lit(",".join(keys))})
     .write.mode("overwrite").parquet(f"{path}-next"))
    recover(spark, path)


def recover(spark: SparkSession, path: str) -> None:
    """Puts merged partitions in place that were written beside the table but not yet applied."""
    pending, applied = f"{path}-next", f"{path}-applied"
    if not is_committed(spark, pending):
        return
    rows = spark.read.parquet(pending)
    write = rows.select(_WRITE, _PARTITIONS, _KEYS).first()
    if write is None or (is_committed(spark, applied) and spark.read.parquet(applied).first()[0] == write[0]):
        return
    partition_by = write[1].split(",")
    (_laid_out(rows.drop(_WRITE, _PARTITIONS, _KEYS), partition_by, write[2].split(",")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    spark.createDataFrame([(write[0],)], f"{_WRITE} string").write.mode("overwrite").parquet(applied)
