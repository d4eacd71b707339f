"""Where jobs keep the tables they write between steps.

Stage tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read them and a lost executor
never loses a finished stage. A fallback folder is created only when a local
session names none; on a cluster the setting is required.

A stage is known by the files it was built from. When a file is added, changed
or removed, the next run builds the stage anew in another folder.
"""

from __future__ import annotations

import hashlib
import pathlib
import tempfile
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new folder."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "local-cluster" in spark.sparkContext.master:
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="spinlog-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _code_tag() -> str:
    """Digest of this package's source, so a code change never reuses an old stage."""
    digest = hashlib.sha1()
    for path in sorted(pathlib.Path(__file__).parent.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:8]


CODE_TAG = _code_tag()


def dataset_tag(*parts: object) -> str:
    """A short stable tag naming one input dataset and parameter set."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def files_tag(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A tag that changes with the path, size or modification time of any file of the tables."""
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    return dataset_tag(*files.agg(F.count("h"), F.bit_xor("h")).first())


def table_path(spark: SparkSession, data_dir: str, name: str, tables: Sequence[str] = ()) -> str:
    """Path of the stage table ``name``, built from the named ``tables`` in ``data_dir``.

    Tables that are kept up to date by merging name no inputs, so their path stays.
    """
    files = files_tag(spark, data_dir, tables) if tables else ""
    tag = dataset_tag(data_dir.rstrip("/"), CODE_TAG, files)
    return f"{checkpoint_root(spark)}/spinlog/{tag}/{name}"
