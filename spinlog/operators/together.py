"""Bring the rows of a group together, in more partitions the more rows there are.

The session's number of shuffle partitions is fixed, so with a larger table each task
would sort more, until it spills to disk. Here a task's share stays the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task can sort in a few hundred megabytes.
ROWS_PER_TASK = 500_000


def partitions_for(spark: SparkSession, rows: int) -> list[int]:
    """The number of partitions for so many rows; empty where the session's own number will do."""
    needed = -(-rows // ROWS_PER_TASK)
    return [needed] if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def together(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has up to ``rows`` rows, with all rows of equal ``keys`` in one partition."""
    return df.repartition(*partitions_for(df.sparkSession, rows), *keys)
