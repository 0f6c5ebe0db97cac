"""Read input feeds by name, each with its declared schema.

A data folder stores a feed either as a Parquet table ``NAME.parquet`` or as raw files in the
subfolder listed in ``_RAW_FEED_READERS``. Both yield the same columns, so every job and query runs
on either.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    monotonically_increasing_id,
    size,
    split,
    substring_index,
)
from pyspark.sql.types import StructType

from bindery import schemas
from bindery.functions.dates import parse_file_date
from bindery.operators.columns import conform_schema
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.scratch import resolve_hadoop_path, materialize
from bindery.sources import workbooks
from bindery.sources.csv_files import find_missing_headers, split_csv
from bindery.sources.documents import Connector, read_documents
from bindery.sources.files import (
    create_file_stream_reader,
    get_arrival_order_columns,
    read_dated_files,
    read_folder,
    filter_by_path,
    exclude_file_dates,
)

# Looks up a feed by name, for plans that read multiple feeds.
FeedReader = Callable[[str], DataFrame]

# A job input: an existing DataFrame, or a path or connector for ``open_feed``.
Source = DataFrame | str | Connector


def open_feed(spark: SparkSession, name: str, source: Source, **options) -> DataFrame:
    """Read the feed ``name`` in ``schemas.FEED_SCHEMAS`` from a '.parquet' path or from raw files.

    ``options`` are passed to the raw feed reader.
    """
    if isinstance(source, DataFrame):
        return source
    schema = schemas.FEED_SCHEMAS[name]
    if isinstance(source, Connector):
        documents = read_documents(
            spark, None, schema[1:], source.source, **source.options
        )
        return _with_ordered_id(documents, schema)
    if _is_parquet_path(source):
        return spark.read.schema(schema).parquet(source)
    _, read_raw = _RAW_FEED_READERS[name]
    return read_raw(spark, source, schema, **options)


def resolve_feed_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a feed's Parquet table if it exists, otherwise its raw subfolder."""
    table_path = f"{data_dir}/{name}.parquet"
    filesystem, path = resolve_hadoop_path(spark, table_path)
    subfolder, _ = _RAW_FEED_READERS[name]
    return table_path if filesystem.exists(path) else f"{data_dir}/{subfolder}"


def resolve_latest_feed_path(
    spark: SparkSession, data_dir: str, name: str, as_of: date = date.max
) -> str:
    """Like ``resolve_feed_path``, but pick the latest '*_yyyy-MM-dd.csv' files up to ``as_of``."""
    path = resolve_feed_path(spark, data_dir, name)
    if _is_parquet_path(path):
        return path
    latest = (
        read_dated_files(spark, path)
        .groupBy(parse_file_date("file_path", "yyyy-MM-dd").alias("day"))
        .agg(count("*").alias("n_parts"), F.min("file_path").alias("file_path"))
        .filter(col("day") <= as_of)
        .orderBy(desc("day"))
        .first()
    )
    if latest is None:
        return path
    return (
        f"{path}/{latest.file_path}"
        if latest.n_parts == 1
        else f"{path}/*_{latest.day}.csv"
    )


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed from a data folder."""
    return open_feed(spark, name, resolve_feed_path(spark, data_dir, name))


def make_feed_reader(
    spark: SparkSession, data_dir: str, **overrides: Source
) -> FeedReader:
    """Return a reader for the feeds in ``data_dir``, with per-feed source ``overrides``."""

    @cache
    def read(name: str) -> DataFrame:
        if name in overrides:
            return open_feed(spark, name, overrides[name])
        return read_feed(spark, data_dir, name)

    return read


def landed_files(
    spark: SparkSession, data_dir: str, *, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Read the landed files whose path starts with ``prefix`` and ends with ``suffix``."""
    files = read_feed(spark, data_dir, "landed_files")
    return repartition_for_parallelism(
        filter_by_path(files, prefix=prefix, suffix=suffix)
    )


def watch_feed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed ``name`` from Parquet files that arrive anywhere under ``folder``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schemas.FEED_SCHEMAS[name])
        .parquet(folder)
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _with_ordered_id(df: DataFrame, schema: StructType, *order_by: str) -> DataFrame:
    """Add the feed's ID column, increasing by ``order_by`` if given, otherwise within each file.

    The result is materialized to keep IDs stable, as another scan may partition files differently.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    numbered = ordered.withColumn(schema.names[0], monotonically_increasing_id())
    return materialize(numbered.select(*schema.names), "feed")


def _read_raw_collection(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    return _with_ordered_id(read_documents(spark, folder, schema[1:]), schema)


def _read_raw_lookup(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    cells = split_csv(read_folder(spark, folder)).leading_cells(schema.names)
    return conform_schema(cells, schema).drop("reason")


def _read_raw_promo_rows(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    files = read_folder(spark, folder, "*.xlsx")
    decoded = workbooks.require_readable(
        workbooks.decode_workbooks(files, schemas.PROMO_HEADERS)
    )
    rows = workbooks.get_sheet_rows(materialize(decoded, "workbooks"))
    return _with_ordered_id(
        rows, schema, *get_arrival_order_columns(files), "sheet_index", "row_index"
    )


def _read_raw_traffic_files(
    spark: SparkSession, folder: str, schema: StructType, skipped: Sequence[date] = ()
) -> DataFrame:
    files = exclude_file_dates(read_dated_files(spark, folder), skipped)
    file_metadata = split_csv(files, preamble=True, heads_only=True).described()
    return file_metadata.withColumn("file_name", _extract_file_name()).select(
        *schema.names
    )


def _read_raw_traffic_rows(
    spark: SparkSession, folder: str, schema: StructType, skipped: Sequence[date] = ()
) -> DataFrame:
    files = exclude_file_dates(read_dated_files(spark, folder), skipped)
    rows = split_csv(files, preamble=True).cells_by_header(schemas.TRAFFIC_HEADERS)
    return rows.withColumnRenamed("record_no", "row_id").select(*schema.names)


def _read_raw_deal_rows(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read deal reports, skipping undated file names unless ``path`` points to a single file."""
    files = read_folder(spark, path).withColumn(
        "report_date", parse_file_date("file_path", "yyyy-MM-dd")
    )
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    reports = split_csv(
        files if filesystem.isFile(hadoop_path) else files.dropna(subset="report_date")
    )
    missing_headers = reports.described().select(
        "file_path", find_missing_headers(schemas.DEAL_HEADERS)
    )
    if (
        invalid_file := missing_headers.toDF("file_path", "columns")
        .filter(size("columns") > 0)
        .first()
    ):
        raise ValueError(
            f"{invalid_file.file_path} lacks the columns {invalid_file.columns}"
        )
    return _with_ordered_id(
        reports.cells_by_header(schemas.DEAL_HEADERS), schema, "uri", "record_no"
    )


def _read_raw_subscriber_rows(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    files = read_folder(spark, path).withColumn(
        "export_date", parse_file_date("file_path", "yyyy-MM-dd")
    )
    rows = split_csv(files).leading_cells(schemas.LIST_EXPORT_SCHEMA.names)
    return _with_ordered_id(rows, schema, "uri", "record_no")


def _read_raw_landed_files(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    return read_folder(spark, folder)


def _read_raw_mail_attachments(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read attachments stored as '<message_id>/<position>/<file_name>'."""
    path_parts = split("file_path", "/")
    attachments = read_folder(spark, folder).select(
        col("file_id").alias("attachment_id"),
        get(path_parts, 0).try_cast("bigint").alias("message_id"),
        get(path_parts, 1).try_cast("int").alias("position"),
        _extract_file_name().alias("file_name"),
        "content",
    )
    return attachments.dropna(subset=["message_id", "position"])


def _extract_file_name() -> Column:
    return substring_index("file_path", "/", -1)


_RAW_FEED_READERS = {
    "books": ("books", _read_raw_collection),
    "newsletter_books": ("newsletter_books", _read_raw_collection),
    "mail_messages": ("mail_messages", read_documents),
    "pricing": ("pricing", _read_raw_lookup),
    "kep_titles": ("kep_titles", _read_raw_lookup),
    "retail_catalog": ("retail_catalog", _read_raw_lookup),
    "promo_rows": ("promos", _read_raw_promo_rows),
    "traffic_files": ("traffic", _read_raw_traffic_files),
    "traffic_rows": ("traffic", _read_raw_traffic_rows),
    "deal_rows": ("deals", _read_raw_deal_rows),
    "subscriber_rows": ("lists", _read_raw_subscriber_rows),
    "landed_files": ("landing", _read_raw_landed_files),
    "mail_attachments": ("attachments", _read_raw_mail_attachments),
}
