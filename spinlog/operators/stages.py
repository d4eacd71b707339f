"""Stage tables: write a result once, reuse it on later runs and after restarts.

A stage counts as written only when Spark's job commit left its ``_SUCCESS``
marker. A run stopped half way leaves no marker, so the next run overwrites
the partial output instead of reading it or appending to it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


@contextmanager
def exclusive(path: str) -> Iterator[None]:
    """Serialise builders of the same path within this driver process."""
    with _LOCKS_GUARD:
        lock = _LOCKS.setdefault(path, threading.Lock())
    with lock:
        yield


def ensure(spark: SparkSession, path: str, write: Callable[[], None]) -> None:
    """Run ``write`` unless the table at ``path`` is already committed."""
    if is_committed(spark, path):
        return
    with exclusive(path):
        if not is_committed(spark, path):
            write()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(spark: SparkSession, path: str, build: Callable[[], DataFrame],
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Read the committed table at ``path``, or build, write and then read it."""
    ensure(spark, path, lambda: write_table(build(), path, partition_by))
    return spark.read.parquet(path)
