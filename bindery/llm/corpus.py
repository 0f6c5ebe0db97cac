"""Corpus table readers and column expressions shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
)

from bindery.operators.partitioning import repartition_for_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir`` and repartition it for parallelism."""
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` reuses it in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]
