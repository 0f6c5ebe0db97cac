"""Validate and parse deal reports from saved email attachments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    isnotnull,
    isnull,
    size,
    when,
)

from bindery.functions.csv_text import ends_in_quotes
from bindery.operators.columns import with_columns_no_pushdown
from bindery.operators.dedupe import dedupe_keep_first
from bindery.schemas import DEAL_HEADERS
from bindery.sources.csv_files import CsvFiles, find_missing_headers, split_csv
from bindery.sources.files import decode_file_content


def get_first_attachments(attachments: DataFrame, message_ids: list[int]) -> DataFrame:
    """Return each message's attachment at position 0, keeping the earliest of any duplicates."""
    first_attachments = attachments.filter(
        col("message_id").isin(message_ids) & (col("position") == 0)
    )
    return dedupe_keep_first(first_attachments, "message_id", "attachment_id")


def validate_deal_reports(attachments: DataFrame) -> CsvFiles:
    """Split attachments into CSV records and set a ``reason`` on invalid or truncated reports.

    Validation uses only the content, since file names are often undated or wrong.
    """
    is_utf8 = is_valid_utf8(col("content").cast("string"))
    content_error = when(~is_utf8, "not_utf8").when(
        ends_in_quotes(decode_file_content()), "cut_off"
    )
    reason = coalesce(
        "reason",
        when(isnull("header"), "empty"),
        when(size(find_missing_headers(DEAL_HEADERS)) > 0, "missing_columns"),
    )
    csv_files = split_csv(with_columns_no_pushdown(attachments, reason=content_error))
    return csv_files.with_files(
        lambda files: with_columns_no_pushdown(files, reason=reason)
    )


def get_report_records(validated_files: CsvFiles) -> DataFrame:
    """Return the records of the valid deal reports as string columns."""
    reports = validated_files.with_files(
        lambda files: files.filter(isnull("reason")).drop("reason")
    )
    return reports.cells_by_header(DEAL_HEADERS)


def get_rejected_attachments(validated_files: CsvFiles) -> DataFrame:
    """Return the attachments that failed validation, with the rejection reason."""
    rejected = validated_files.described().filter(isnotnull("reason"))
    return rejected.select("attachment_id", "message_id", "file_name", "reason")
