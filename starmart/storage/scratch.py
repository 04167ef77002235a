"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.storage.files import FileSystem, ManagedFolder

_run_folders: dict[str, ManagedFolder] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_cleanup_scope: ContextVar[list[ManagedFolder]] = ContextVar("temporary_copies")
_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in this run's own folder under `spark.checkpoint.dir`."""
    return _get_run_folder(spark).child(label)


def _get_run_folder(spark: SparkSession) -> ManagedFolder:
    with _lock:
        base_dir = get_checkpoint_dir(spark)
        if base_dir not in _run_folders:
            _run_folders[base_dir] = FileSystem(spark, base_dir).new_folder(
                base_dir, "starmart"
            )
        return _run_folders[base_dir]


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write `rows` to scratch Parquet files and return a DataFrame that reads them.

    This truncates the lineage and gives Spark a size estimate for broadcast decisions.
    Dictionary encoding is disabled to keep that estimate close to the in-memory size.
    """
    spark = rows.sparkSession
    folder = _get_run_folder(spark).subfolder(label)
    _cleanup_scope.get([]).append(folder)
    folder_writer(rows).option("parquet.enable.dictionary", "false").parquet(
        folder.path
    )
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    with _lock:
        _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        with _lock:
            folder = _materialized_folders.pop(df)
        folder.remove()


@contextmanager
def temporary_copies() -> Iterator[None]:
    """On exit, delete everything materialized in the block. For jobs that write all results out."""
    folders: list[ManagedFolder] = []
    token = _cleanup_scope.set(folders)
    try:
        yield
    finally:
        _cleanup_scope.reset(token)
        for folder in folders:
            folder.remove()


def folder_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the `_SUCCESS` marker, for paths published only once complete."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def clear_scratch() -> None:
    """Delete this run's scratch directories. DataFrames that still read them become unusable."""
    with _lock:
        while _run_folders:
            _run_folders.popitem()[1].remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="starmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()
