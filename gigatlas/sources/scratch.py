"""Intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is written there once. This truncates its lineage, protects it from
executor loss, and gives the query planner accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gigatlas.session import is_local
from gigatlas.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Titles and links compress to about half the size they do with Snappy, Spark's default.
COMPRESSION = "zstd"

_run_folders: dict[str, str] = {}
_lock = threading.Lock()
_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``; local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gigatlas-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's subdirectory of the checkpoint directory."""
    with _lock:
        checkpoint_dir = shared_folder(spark)
        run_dir = _run_folders.setdefault(
            checkpoint_dir, f"{checkpoint_dir}/gigatlas-{uuid.uuid4().hex}"
        )
    path = f"{run_dir}/{label}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    created_paths: list[str] = []
    token = _scoped_folders.set(created_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_paths:
            folders.delete_path(spark, path)


def clear(spark: SparkSession) -> None:
    """Delete this run's scratch directories, invalidating any DataFrames that read from them."""
    with _lock:
        while _run_folders:
            folders.delete_path(spark, _run_folders.popitem()[1])
