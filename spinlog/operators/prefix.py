"""Distributed running totals in a global order, without a single-partition window.

Rows are range-partitioned and sorted on the order column, each partition
computes its own running total in one Arrow-batched pass, and the partition
totals (one row per partition, so a bounded side) are turned into offsets and
added back. The sorted, locally summed rows are checkpointed so that the
partition assignment the offsets refer to can never change on recomputation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.workspace import checkpoint_root


def running_total_before(df: DataFrame, order: str, value: str, name: str = "before",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows strictly earlier in ``order``.

    ``order`` must be unique per row (for example after a group-by on it).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(n, F.col(order)).sortWithinPartitions(order)
                   .withColumn("_pid", F.spark_partition_id()))
    schema = T.StructType(sorted_rows.schema.fields + [T.StructField("_local", T.LongType())])

    def local_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = 0
        for batch in batches:
            vals = batch[value].fillna(0).astype("int64")
            cum = vals.cumsum()
            batch["_local"] = (cum - vals + carried).astype("int64")
            if len(vals):
                carried += int(cum.iloc[-1])
            yield batch

    local = sorted_rows.mapInPandas(local_totals, schema).checkpoint(eager=True)
    sums = local.groupBy("_pid").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_pid", F.coalesce(
        F.sum("_sum").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).cast("long").alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def row_number_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in ``order``, without a per-group task.

    Rows are range-partitioned on (groups, order), so a large group spreads over
    several partitions. Row ids ascend within a partition, so a row's place there
    is its id less the group's first; a small table of (partition, group, rows)
    gives what lies before. ``order`` must make rows unique within a group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc() for g in groups] + list(order)
    local = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
             .withColumn("_id", F.monotonically_increasing_id())
             .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    sizes = local.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_pid").alias("_p"), *[F.col(g).alias(f"_g_{g}") for g in groups],
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_off"))
    same = F.col("_pid") == F.col("_p")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return local.join(offsets, same).withColumn(name, (F.col("_off") + F.col("_id")).cast("int")).select(*df.columns, name)
