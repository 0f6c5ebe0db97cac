"""Partitioning and caching helpers."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from bindery.functions import ColumnOrName
from bindery.scratch import resolve_hadoop_path

# Inputs with more files than this are assumed to be well partitioned and are not inspected.
_MAX_FILES_TO_INSPECT = 64

# Spark's default ``spark.sql.files.openCostInBytes``, below which a scan does not split a file.
_MIN_SPLIT_BYTES = 4 << 20

# Below this on-disk input size per task, a shuffle costs more than the extra parallelism saves.
_MIN_TASK_BYTES = 96 << 10
_MAX_TASKS_PER_SPLIT = 64

# A quarter of Spark's default ``spark.sql.files.maxPartitionBytes``.
_LIGHT_TASK_BYTES = 32 << 20


def repartition_for_parallelism(
    df: DataFrame, *partition_by: ColumnOrName
) -> DataFrame:
    """Repartition before expensive per-row work if the scan would leave most cores idle.

    One task reads a whole Parquet row group or raw file. If the largest split is less than two
    cores' share of the input, as in any large table, ``df`` is returned unchanged. When
    repartitioning, rows with equal ``partition_by`` values go to the same partition.
    """
    spark = df.sparkSession
    sizes = _get_input_file_sizes(df)
    total_bytes = sum(sizes.values())
    if not total_bytes:
        return df
    scan_parallelism = max(
        total_bytes
        // max(_estimate_split_bytes(spark, uri, size) for uri, size in sizes.items()),
        1,
    )
    n_tasks = min(
        spark.sparkContext.defaultParallelism,
        total_bytes // _MIN_TASK_BYTES,
        scan_parallelism * _MAX_TASKS_PER_SPLIT,
    )
    return (
        df if n_tasks < 2 * scan_parallelism else df.repartition(n_tasks, *partition_by)
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` reads files whose total size is small enough for a single task."""
    sizes = _get_input_file_sizes(df)
    return bool(sizes) and sum(sizes.values()) <= _LIGHT_TASK_BYTES


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _get_input_file_sizes(df: DataFrame) -> dict[str, int]:
    """Return each input file's size in bytes, or an empty dict if there are too many to inspect."""
    files = [] if df.isStreaming else df.inputFiles()
    sizes = {}
    for uri in map(unquote, files if len(files) <= _MAX_FILES_TO_INSPECT else []):
        filesystem, path = resolve_hadoop_path(df.sparkSession, uri)
        sizes[uri] = filesystem.getFileStatus(path).getLen()
    return sizes


def _estimate_split_bytes(spark: SparkSession, uri: str, size: int) -> int:
    """Estimate how many bytes of a file a single task has to read."""
    if size <= _MIN_SPLIT_BYTES or not uri.endswith(".parquet"):
        return size
    filesystem, path = resolve_hadoop_path(spark, uri)
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(path, filesystem.getConf())
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return max(size // reader.getRowGroups().size(), _MIN_SPLIT_BYTES)
