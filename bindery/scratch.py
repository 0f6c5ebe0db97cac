"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class _ScratchResources:
    """Scratch directories and databases allocated by this process for one Spark application."""

    name: str = field(default_factory=lambda: f"bindery-{uuid.uuid4().hex}")
    roots: set[str] = field(default_factory=set)
    databases: list[str] = field(default_factory=list)


_lock = threading.Lock()
_resources_by_app_id: dict[str, _ScratchResources] = {}
_current_temp_dir: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def allocate_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Name a new folder below the one that ``spark.checkpoint.dir`` points to."""
    resources = _get_scratch_resources(spark)
    root = f"{_get_checkpoint_dir(spark)}/{resources.name}"
    resources.roots.add(root)
    return f"{_current_temp_dir.get() or root}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the ``with`` block."""
    with _temporary_dir(spark, "passing") as temp_dir:
        token = _current_temp_dir.set(temp_dir)
        try:
            yield
        finally:
            _current_temp_dir.reset(token)


def allocate_scratch_database(spark: SparkSession) -> str:
    """Return a unique catalog database name, registered for cleanup by ``release_scratch``."""
    name = f"bindery_trial_{uuid.uuid4().hex}"
    _get_scratch_resources(spark).databases.append(name)
    return name


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint,
    the result has size statistics for join planning and supports column pruning.
    """
    return _stored(df, allocate_scratch_dir(df.sparkSession, purpose), "snappy")


@contextmanager
def staged(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame with zstd compression and delete the files on exit."""
    with _temporary_dir(df.sparkSession, purpose) as temp_dir:
        yield _stored(df, temp_dir, "zstd")


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch storage, invalidating any DataFrames that read from it."""
    with _lock:
        resources = _resources_by_app_id.pop(spark.sparkContext.applicationId, None)
    if resources is None:
        return
    for database in resources.databases:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    for root in resources.roots:
        filesystem, path = resolve_hadoop_path(spark, root)
        filesystem.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def _temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    temp_dir = allocate_scratch_dir(spark, purpose)
    try:
        yield temp_dir
    finally:
        filesystem, path = resolve_hadoop_path(spark, temp_dir)
        filesystem.delete(path, True)


def _stored(df: DataFrame, folder: str, compression: str) -> DataFrame:
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_scratch_resources(spark: SparkSession) -> _ScratchResources:
    with _lock:
        return _resources_by_app_id.setdefault(
            spark.sparkContext.applicationId, _ScratchResources()
        )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
