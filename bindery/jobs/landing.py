"""Ingest the four types of landed files and quarantine unreadable input.

Queries read from the data directory's ``landing`` subdirectory or from its landed files table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bindery.plans.subscribers.exports import LIST_EMAILS
from bindery.plans.traffic.reports import validate_report_period
from bindery.schemas import (
    BOOK_DOCUMENT_SCHEMA,
    BOOK_JSON_FIELDS,
    PROMO_HEADERS,
    TRAFFIC_HEADERS,
)
from bindery.scratch import materialize
from bindery.sinks.publish import replace_table_and_schema
from bindery.sinks.tables import Table, Warehouse
from bindery.sources import documents, workbooks
from bindery.sources.csv_files import split_csv
from bindery.sources.feeds import landed_files
from bindery.sources.files import filter_by_file_dates


def load_workbooks(files_df: DataFrame, quarantine_table: Table) -> DataFrame:
    """Decode promotion workbooks once, quarantine unreadable ones, and return rows from the rest."""
    decoded_df = materialize(
        workbooks.decode_workbooks(files_df, PROMO_HEADERS), "workbooks"
    )
    replace_table_and_schema(
        workbooks.get_unreadable_workbooks(decoded_df), quarantine_table
    )
    return workbooks.get_sheet_rows(decoded_df)


def load_book_dumps(files_df: DataFrame, quarantine_table: Table) -> DataFrame:
    """Parse book dumps, quarantine malformed lines, and return the valid documents."""
    lines_df = materialize(
        documents.read_json_lines(files_df, BOOK_DOCUMENT_SCHEMA, BOOK_JSON_FIELDS),
        "dumps",
    )
    replace_table_and_schema(documents.get_malformed_lines(lines_df), quarantine_table)
    return documents.get_valid_documents(lines_df)


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sheets of the landed workbooks as strings, mapping columns by header."""
    quarantine_table = Warehouse.scratch(spark).table("unreadable_workbooks")
    rows_df = load_workbooks(
        landed_files(spark, data_dir, suffix=".xlsx"), quarantine_table
    )
    return rows_df.select("file_id", "sheet_index", "row_index", "tab", *PROMO_HEADERS)


def read_book_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid documents from the landed JSON Lines dumps, with their file ID and line number."""
    quarantine_table = Warehouse.scratch(spark).table("broken_dump_lines")
    books_df = load_book_dumps(
        landed_files(spark, data_dir, prefix="dumps/"), quarantine_table
    )
    return books_df.select("file_id", "line_no", *BOOK_DOCUMENT_SCHEMA.names)


def read_traffic_csv(
    spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read landed traffic report records as strings, optionally filtering files by ``dates``."""
    files_df = filter_by_file_dates(
        landed_files(spark, data_dir, prefix="traffic/"), dates
    )
    reports = split_csv(files_df, preamble=True)
    validated_reports = reports.with_files(
        lambda headers_df: validate_report_period(headers_df, "file_path")
    )
    records_df = validated_reports.cells_by_header(TRAFFIC_HEADERS)
    return records_df.select(
        "file_id", "record_no", "file_date", "stated_date", *TRAFFIC_HEADERS
    )


def read_list_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read profile IDs and email addresses from the landed list exports by column position."""
    files_df = landed_files(spark, data_dir, prefix="lists/")
    records_df = split_csv(files_df).leading_cells(LIST_EMAILS.names)
    return records_df.select("file_id", "record_no", *LIST_EMAILS.names)
