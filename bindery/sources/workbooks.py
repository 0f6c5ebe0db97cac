"""Decode XLSX workbooks into rows of strings, in parallel on the executors."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, isnotnull, isnull, lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from bindery.operators.partitioning import repartition_for_parallelism
from bindery.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from bindery.sources import xlsx

# Pickle by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)

_FILE_METADATA_COLUMNS = ("file_id", "file_path", "landed_at")
_ROWS_PER_BATCH = 10_000


def decode_workbooks(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Read every sheet of every file, resolving ``headers`` (name -> header) against its row 1.

    An unreadable workbook yields only a single row, with the error in ``reason``. Use
    ``get_sheet_rows`` and ``get_unreadable_workbooks`` to separate data rows from error rows.
    """
    schema = build_schema(
        file_id=LONG,
        file_path=STRING,
        landed_at=TIMESTAMP_NTZ,
        reason=STRING,
        sheet_index=INT,
        tab=STRING,
        row_index=INT,
        **dict.fromkeys(headers, STRING),
    )
    arrow_schema = to_arrow_schema(schema)
    header_names = list(headers.values())
    null_padding = [None] * (len(schema) - len(_FILE_METADATA_COLUMNS) - 1)

    def to_record_batches(rows: Iterable[tuple]) -> list[pa.RecordBatch]:
        """Buffer rows as Arrow batches so none are emitted until the whole workbook is parsed."""
        chunks = batched(rows, _ROWS_PER_BATCH)
        return [
            pa.record_batch(list(zip(*chunk)), schema=arrow_schema) for chunk in chunks
        ]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_row in zip(*batch.columns):
                *metadata, content = (value.as_py() for value in file_row)
                try:
                    output_batches = to_record_batches(
                        (*metadata, None, *row)
                        for row in xlsx.iter_sheet_rows(content, header_names)
                    )
                except xlsx.CORRUPT_WORKBOOK_ERRORS as error:
                    output_batches = to_record_batches(
                        [(*metadata, f"{type(error).__name__}: {error}", *null_padding)]
                    )
                yield from output_batches

    return (
        repartition_for_parallelism(files)
        .select(*_FILE_METADATA_COLUMNS, "content")
        .mapInArrow(decode, schema)
    )


def get_sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the data rows of the readable workbooks."""
    return decoded.where(isnull("reason")).drop("reason")


def get_unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return one row per unreadable workbook, with the failure reason."""
    return decoded.where(isnotnull("reason")).select("file_id", "file_path", "reason")


def require_readable(decoded: DataFrame) -> DataFrame:
    """Fail the read on any unreadable workbook, for callers that do not track rejected files."""
    error_message = concat("file_path", lit(" is no readable workbook: "), "reason")
    return decoded.withColumn(
        "reason", when(isnotnull("reason"), raise_error(error_message))
    )
