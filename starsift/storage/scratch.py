"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from starsift.storage.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scratch_dirs: dict[str, str] = {}


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for aggregates read a few times."""
    _resolve_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. Best for large intermediate results.

    Unlike a checkpoint, Parquet has columnar compression and gives Spark accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    shared_dir = _resolve_shared_dir(spark)
    if shared_dir not in _scratch_dirs:
        _scratch_dirs[shared_dir] = (
            Folder(spark, shared_dir).temporary_child("scratch").path
        )
    return f"{_scratch_dirs[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def _resolve_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory, and use it for checkpoints if none is set yet."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
        or _create_local_dir(sc)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _create_local_dir(sc: SparkContext) -> str:
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="starsift-")
