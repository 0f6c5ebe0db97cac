"""Read input files as rows of ``(file_id, file_path, landed_at, content)``.

The workbook, report and dump readers accept these rows, so they work the same way on a folder, a
file stream or a table of landed files. Directory-backed rows also have a ``uri``, which is used to
read text files of any size in blocks, whereas ``content`` is limited to 2 GB.
"""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    timestamp_millis,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from bindery.functions.dates import parse_file_date
from bindery.functions.text import replace_literal
from bindery.schemas import LONG, STRING, build_schema
from bindery.scratch import resolve_hadoop_path
from bindery.sources.literals import create_literal_df

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Matches a URI's scheme and host, plus up to a given number of directory levels.
_PATH_PREFIX_PATTERN = r"\A[^/]*(?://[^/]*)?/(?:[^/]*/){0,%d}"


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read files under ``folder`` whose names match the glob ``pattern``, including empty files."""
    files = _load_files(spark.read, folder, pattern)
    empty_files = _find_empty_files(files, folder)
    return files if empty_files is None else files.union(empty_files)


def watch_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like ``read_folder``, but return a stream that emits each file once, on arrival.

    An empty file triggers a micro-batch but produces no row; see ``find_empty_stream_files``.
    """
    files = _load_files(
        create_file_stream_reader(spark, files_per_batch), folder, pattern
    )
    return files.withMetadata("uri", {"folder": folder, "pattern": pattern})


def find_empty_stream_files(stream: DataFrame) -> DataFrame | None:
    """Return the empty files currently in a ``watch_folder`` stream's source folder, if any."""
    if not is_directory_backed(stream):
        return None
    source_options = stream.schema["uri"].metadata
    return _find_empty_files(
        _load_files(stream.sparkSession.read, **source_options),
        source_options["folder"],
    )


def is_directory_backed(files: DataFrame) -> bool:
    """Return whether the rows represent files in a directory rather than files in a table."""
    return "uri" in files.columns


def get_arrival_order_columns(files: DataFrame) -> list[str]:
    """Return the arrival-order sort keys. Directory-backed IDs are hashes, so carry no order."""
    return ["landed_at", "file_path"] if is_directory_backed(files) else ["file_id"]


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming file reader that also picks up old files.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_dated_files(
    spark: SparkSession, folder: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read CSV files. If ``dates`` is given, open only the matching '*_yyyyMMdd.csv' files."""
    if dates is None:
        return read_folder(spark, folder, "*.csv")
    date_suffixes = ",".join(f"{day:%Y%m%d}" for day in dates)
    return filter_by_file_dates(
        read_folder(spark, folder, f"*_{{{date_suffixes}}}.csv"), dates
    )


def filter_by_path(
    files: DataFrame, *, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Keep the files whose path starts with ``prefix`` and ends with ``suffix``."""
    path = col("file_path")
    return files.filter(path.startswith(prefix) & path.endswith(suffix))


def filter_by_file_dates(files: DataFrame, dates: Sequence[date] | None) -> DataFrame:
    """Keep files whose file name date is in ``dates``, or all files if ``dates`` is ``None``."""
    return (
        files
        if dates is None
        else files.filter(parse_file_date("file_path").isin(list(dates)))
    )


def exclude_file_dates(
    files: DataFrame, dates: Sequence[date], path_column: str = "file_path"
) -> DataFrame:
    """Filter out files whose file name date is in ``dates``, without opening them."""
    return files.filter(
        ~parse_file_date(path_column).isin(list(dates)).eqNullSafe(True)
    )


def decode_file_content() -> Column:
    """Decode ``content`` as UTF-8 and strip any byte order mark. Invalid bytes become U+FFFD."""
    text = make_valid_utf8(col("content").cast("string"))
    return regexp_replace(text, "\\A\ufeff", "")


def _load_files(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    """Load binary files, using ``_metadata`` so filters can prune files without opening them."""
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, recursiveFileLookup=True, pathGlobFilter=pattern)
    )
    uri = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return _select_file_metadata(files, folder, uri, modified_at)


def _find_empty_files(files: DataFrame, folder: str) -> DataFrame | None:
    """Return any zero-byte files, which Spark lists but produces no rows for."""
    spark, empty_files = files.sparkSession, []
    scanned_paths = {urlparse(uri).path for (uri,) in files.select("uri").collect()}
    for uri in files.inputFiles():
        if urlparse(uri).path not in scanned_paths:
            filesystem, path = resolve_hadoop_path(spark, unquote(uri))
            status = filesystem.getFileStatus(path)
            empty_files.append(
                (status.getPath().toUri().toString(), status.getModificationTime())
            )
    if not empty_files:
        return None
    df = create_literal_df(
        spark, build_schema(uri=STRING, millis=LONG), empty_files
    ).withColumn("content", lit(b""))
    return _select_file_metadata(df, folder, col("uri"), timestamp_millis("millis"))


def _select_file_metadata(
    files: DataFrame, folder: str, uri: Column, modified_at: Column
) -> DataFrame:
    filesystem, root = resolve_hadoop_path(files.sparkSession, folder)
    relative_path = regexp_replace(
        uri, _PATH_PREFIX_PATTERN % filesystem.makeQualified(root).depth(), ""
    )
    return files.select(
        xxhash64(uri, modified_at).alias("file_id"),
        url_decode(replace_literal(relative_path, "+", "%2B")).alias("file_path"),
        modified_at.cast("timestamp_ntz").alias("landed_at"),
        "content",
        uri.alias("uri"),
    )
