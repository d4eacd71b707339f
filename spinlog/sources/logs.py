"""Station logs that are kept apart, one per station, read as one airplay table.

Which station a log belongs to is told by the caller, never by the log's path: a name
such as '007' would come back from a path as a number, and names that differ only in
case share a folder on some file systems.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.operators.stages import stage
from spinlog.sources.tables import AIRPLAYS, check_schema

#: A station's log has all columns of the airplay table but the station.
LOG = T.StructType([f for f in AIRPLAYS.fields if f.name != "station"])

#: Logs whose schemas are read at once; each takes a look at the footers of its files.
CHECKED_AT_ONCE = 16


def log_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a log; raises SchemaMismatch if a column is missing or of another type."""
    log = spark.read.option("mergeSchema", "true").parquet(path)
    check_schema(log.schema, LOG, path)
    return log.inputFiles()


def station_logs(spark: SparkSession, logs: Iterable[tuple[str, str]]) -> DataFrame:
    """All rows of the given (station, path) logs, each with its station.

    Columns are matched by name; others than the declared ones are left out. Rows are
    taken as they are, repeats and nulls included. All logs are read in one scan, so
    thousands of small ones cost no more than one large log.
    """
    logs = list(logs)
    if not logs:
        return spark.createDataFrame([], AIRPLAYS)
    with ThreadPoolExecutor(CHECKED_AT_ONCE) as pool:
        files = list(pool.map(lambda log: log_files(spark, log[1]), logs))
    # Spark writes a local file's address with one slash in one place and with three in another.
    address = F.regexp_replace("_file", "^([^:/]+):/+", "$1:/")
    owner = spark.createDataFrame([(file, station) for (station, _), own in zip(logs, files) for file in own],
                                  "_file string, station string").withColumn("_file", address)
    rows = spark.read.schema(LOG).parquet(*[path for _, path in logs]).select("*", F.col("_metadata.file_path").alias("_file"))
    return rows.withColumn("_file", address).join(owner, "_file").select(*AIRPLAYS.names)


def combine_station_logs(spark: SparkSession, logs: Iterable[tuple[str, str]], path: str) -> DataFrame:
    """Saves all (station, path) logs as one airplay table at ``path``, unless it is there already.

    With ``path`` ending in ``airplays.parquet``, its folder serves every job over plays.
    """
    return stage(spark, path, lambda: station_logs(spark, logs)).select(*AIRPLAYS.names)
