"""Per-group ranking and top-k.

A ``row_number`` filter with a constant bound is planned by Spark with a
``WindowGroupLimit`` before the shuffle, so each task keeps only its local k
best rows per group and a hot group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orderings(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                name: str = "rank") -> DataFrame:
    """Add a gap-free, tie-free position (1, 2, ...) within each group."""
    w = Window.partitionBy(*groups).orderBy(*_orderings(order))
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], k: int,
          name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``name``."""
    return rank_within(df, groups, order, name).filter(F.col(name) <= k)
