"""Tables kept up to date with a folder of input files that grows.

A log beside the table names the files merged into it, so a run reads only files that
came since. A file is noted once before its rows are merged and once after. If a run
stops in between, the next one merges the file again, which changes nothing, since
merging is idempotent. When a noted file was changed or removed, its old rows can't be
told apart any more, and the table is built anew from all files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators.stages import exclusive, is_committed
from spinlog.sources.tables import read_files, table_file

_LOG = "number int, table string, path string, length bigint, modified timestamp, merged boolean"


def current_files(spark: SparkSession, path: str) -> set[tuple]:
    """(path, size, modification time) of every file below ``path``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return {tuple(r) for r in files.select("path", "length", "modificationTime").collect()}


def up_to_date(spark: SparkSession, root: str, data_dir: str, name: str,
               merge: Callable[[str, DataFrame], None]) -> str:
    """Path of a table under ``root`` that holds the input table ``name`` to its last file.

    ``merge(path, rows)`` merges the rows of new files into the table at ``path``, or
    begins it. It must give the same table whatever the order and grouping of files.
    """
    log = f"{root}/files"

    def note(number: int, table: str, files: Sequence[tuple], merged: bool) -> None:
        rows = [(number, table, *file, merged) for file in files]
        spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(log)

    with exclusive(root):
        files = current_files(spark, table_file(data_dir, name))
        noted = spark.read.schema(_LOG).parquet(log).collect() if is_committed(spark, log) else []
        number = max((r["number"] for r in noted), default=0)
        noted = [r for r in noted if r["number"] == number]
        table = noted[0]["table"] if noted else ""
        if not noted or not {tuple(r[2:5]) for r in noted} <= files:
            number, table, noted = number + 1, f"{root}/{uuid.uuid4().hex}", []
        new = sorted(files - {tuple(r[2:5]) for r in noted if r["merged"]})
        if new:
            note(number, table, new, False)
            merge(table, read_files(spark, name, [path for path, _, _ in new]))
            note(number, table, new, True)
    return table
