"""Read CSV files of any size using a single dialect.

Cells are comma-delimited and quotes are escaped by doubling. Records end in LF, CRLF or CR, which
may be mixed, and line breaks inside quoted cells are preserved. Backslashes, and quotes in unquoted
cells, are literal characters. A byte order mark and empty lines are ignored; empty cells are null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from bindery.functions.csv_text import split_csv_cells, split_csv_records, csv_value
from bindery.operators.columns import with_columns_no_pushdown
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.scratch import materialize
from bindery.sources.files import decode_file_content, is_directory_backed
from bindery.sources.lines import read_numbered_records


@dataclass(frozen=True)
class CsvFiles:
    """CSV files that have been split into records.

    ``files`` has one row per file, with its ``header`` names and the ``preamble`` text above them.
    Each is null if the file is too short to contain it. Table-backed files keep their records in
    these rows, while directory-backed files keep them separately in ``stored``.
    """

    files: DataFrame
    stored: DataFrame | None = None

    def with_files(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``transform`` to filter the files or add columns that their records inherit."""
        return replace(self, files=transform(self.files))

    def described(self) -> DataFrame:
        """Return one metadata row per file, without its records."""
        return self.files.drop("_records")

    def cells_by_header(self, headers: Mapping[str, str]) -> DataFrame:
        """Return each record's file metadata, 1-based ``record_no`` and requested columns.

        ``headers`` maps output column names to CSV headers, which are resolved per file. A missing
        header yields null, and a duplicate header resolves to its first occurrence.
        """
        header_names = lit(list(headers.values()))
        positions = F.transform(
            header_names, lambda name: array_position("header", name).cast("int") - 1
        )
        return self._cells(list(headers), positions)

    def leading_cells(self, names: Sequence[str]) -> DataFrame:
        """Like ``cells_by_header``, but select the first cells by position, ignoring the header."""
        return self._cells(names, lit(list(range(len(names)))))

    def _cells(self, names: Sequence[str], positions: Column) -> DataFrame:
        files = self.files.withColumn("_places", positions).drop("header", "preamble")
        file_columns = files.drop("_records", "_places").columns
        if self.stored is None:
            numbered = posexplode("_records").alias("_index", "record")
            records = repartition_for_parallelism(
                files.select(*file_columns, "_places", numbered)
            )
            records = records.withColumn("record_no", col("_index").cast("bigint") + 1)
        else:
            records = self.stored.join(materialize(files, "layouts"), "uri")
        cells = [csv_value(get("_cells", get("_places", i))) for i in range(len(names))]
        parsed = records.withColumn("_cells", split_csv_cells("record"))
        return parsed.select(*file_columns, "record_no", *cells).toDF(
            *file_columns, "record_no", *names
        )


def split_csv(
    files: DataFrame, *, preamble: bool = False, heads_only: bool = False
) -> CsvFiles:
    """Split files into records. Set ``preamble`` if each file has one record above its header.

    Set ``heads_only`` if the data records are not needed, so files need not be read in full.
    """
    n_header_rows = 1 + preamble

    def with_header_columns(df: DataFrame) -> DataFrame:
        header = F.transform(
            split_csv_cells(get("_records", n_header_rows - 1)), csv_value
        )
        return df.withColumns(
            {"header": header, "preamble": get("_records", n_header_rows - 2)}
        )

    if not is_directory_backed(files):
        parsed = with_columns_no_pushdown(
            files, _records=split_csv_records(decode_file_content())
        ).drop("content")
        data_records = F.slice("_records", n_header_rows + 1, size("_records"))
        return CsvFiles(
            with_header_columns(parsed).withColumn("_records", data_records)
        )

    records = read_numbered_records(files, heads_only)
    records = records.withColumn("record_no", col("record_no") - n_header_rows)
    sorted_records = sort_array(collect_list(struct("record_no", "record")))["record"]
    header_rows = (
        records.filter("record_no <= 0")
        .groupBy("uri")
        .agg(sorted_records.alias("_records"))
    )
    file_metadata = with_header_columns(
        files.drop("content").join(header_rows, "uri", "left")
    ).drop("_records")
    return CsvFiles(
        materialize(file_metadata, "csv-files"), records.filter("record_no > 0")
    )


def find_missing_headers(headers: Mapping[str, str]) -> Column:
    """Return the ``headers`` missing from a file's ``header``, or null if it has no header."""
    return array_except(lit(list(headers.values())), "header")
