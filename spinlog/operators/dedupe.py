"""Keep one row per key, chosen by an ordering, without a window over raw rows.

The choice is a ``min`` over a struct of the ordering columns followed by the
rest of the row. That is an aggregate with a map-side partial step, so a key
repeated many times collapses before the shuffle instead of landing whole in
one task, as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               descending: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values, nulls first.

    Columns named in ``descending`` are compared largest first (nulls last).
    Remaining columns break any further tie, smallest first. Output keeps the
    input's columns and order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields: list[Column] = []
    for c in list(order) + rest:
        if c in descending:
            # Negate numeric columns so the smallest struct holds the largest value.
            fields.append((-F.col(c)).alias(f"_neg_{c}"))
            fields.append(F.col(c))
        else:
            fields.append(F.col(c))
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]) \
        .select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` values (nulls lose).

    Remaining columns break any further tie, largest first.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]) \
        .select(*df.columns)
