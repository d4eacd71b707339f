"""Reading corpus tables and the helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from spinlog.workspace import checkpoint_root

#: Columns of a document table.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")

#: Rows are dealt to this many folds by the CRC-32 of their id; one fold is never learnt from.
FOLDS, HELD_OUT = 4, 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fold kept back for testing; a null id counts as empty text."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(F.encode(text, "UTF-8")) % FOLDS == HELD_OUT


def new_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def kept(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder.

    Later steps read the files, so they neither repeat the work before nor
    depend on an executor that may be lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Rows of ids that are sent to every executor at most; about 50 MB there.
SENT_ROWS = 500_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """Marks a written table of ids for a broadcast join if it is small.

    A larger one is joined by a shuffle; the result is the same.
    """
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def sampled(key: Column, share: Column | float) -> Column:
    """A fixed pseudo-random choice of about ``share`` of the keys."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``place``, each row's position from 0 within its ``group`` by ``order``.

    Rows are dealt to tasks by range, so a large group spreads over many of them.
    """
    ranged = kept(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("_at", F.monotonically_increasing_id()))
    # The id's upper bits name the task that wrote the row.
    ranged = ranged.withColumn("_task", F.shiftright("_at", 33))
    runs = ranged.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_task")) - F.col("_n")
    runs = kept(runs.select(group, "_task", (F.col("_first") - before).alias("_shift")))
    return (ranged.join(sent_if_small(runs), [group, "_task"])
            .withColumn("place", F.col("_at") - F.col("_shift")).drop("_at", "_task", "_shift"))
