"""Side metrics gathered during a pass, with no second query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observed(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate ``metrics`` to ``df``; read them after an action."""
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
