"""Streaming ingestion and aggregation of traffic reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bindery.operators.periods import is_closed_month
from bindery.plans.traffic import reports
from bindery.schemas import (
    DATE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TRAFFIC_HEADERS,
    build_schema,
)
from bindery.sinks.tables import CatalogTable
from bindery.sources.csv_files import split_csv
from bindery.sources.files import is_directory_backed
from bindery.streaming.sinks import (
    append_batch,
    create_batch_table,
    start_file_foreach_batch,
    start_upserts,
)

_RECORDS_SCHEMA = StructType(
    [*build_schema(file_id=LONG, record_no=LONG), *reports.TRAFFIC_MONTHLY_SCHEMA]
)
_REJECTED_FILES_SCHEMA = build_schema(
    file_id=LONG,
    file_path=STRING,
    landed_at=TIMESTAMP_NTZ,
    preamble=STRING,
    file_date=DATE,
    stated_date=DATE,
    verdict=STRING,
)


def start_report_loads(
    files: DataFrame,
    target: CatalogTable,
    checkpoint: str,
    *,
    start: date,
    run_day: date | Column,
    every: str | None = None,
) -> StreamingQuery:
    """Validate, parse and load each raw report file once into a table partitioned by month.

    Files for the same month come from different accounts, so they are additive. Files that are not
    valid reports for a month closed by ``run_day`` are recorded in ``<target>_rejected_files``.
    """
    rejected_table = target.companion("rejected_files")
    verdict = col("verdict")
    create_batch_table(target, _RECORDS_SCHEMA, ["date"])
    create_batch_table(rejected_table, _REJECTED_FILES_SCHEMA)

    def validate_files(metadata_df: DataFrame) -> DataFrame:
        is_out_of_range = (verdict == reports.ACCEPTED) & ~is_closed_month(
            "file_date", start, run_day
        )
        validated_df = reports.validate_report_period(metadata_df, "file_path")
        final_verdict = when(is_out_of_range, "no_closed_month").otherwise(verdict)
        return validated_df.withColumn("verdict", final_verdict)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = split_csv(batch_df, preamble=True).with_files(validate_files)
        accepted = validated.with_files(
            lambda metadata_df: metadata_df.filter(verdict == reports.ACCEPTED)
        )
        # Rebalance so each task writes only a few months, while skewed months are split across tasks.
        raw_records = accepted.cells_by_header(TRAFFIC_HEADERS).hint(
            "rebalance", "file_date"
        )
        month = col("file_date").alias("date")
        records = raw_records.select(
            "file_id", "record_no", month, *reports.parse_report_columns()
        )
        append_batch(records, target, batch_id)
        append_batch(
            validated.described().filter(verdict != reports.ACCEPTED),
            rejected_table,
            batch_id,
        )

    file_stream = files.drop("content") if is_directory_backed(files) else files
    return start_file_foreach_batch(
        file_stream, load_batch, rejected_table, checkpoint, every
    )


def read_loaded_records(target: CatalogTable) -> DataFrame:
    """Return the records that ``start_report_loads`` has loaded so far."""
    return target.read().select(*_RECORDS_SCHEMA.names)


def start_product_totals(
    lines: DataFrame, target: CatalogTable, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert running totals per report file and product.

    Report selection is deferred to ``product_totals``, because a month can close or
    receive a newer report after its rows have arrived.
    """
    grouped = lines.select("file_id", *reports.parse_report_columns()).groupBy(
        "file_id", "asin"
    )
    totals = grouped.agg(
        count("*").alias("n_rows"),
        F.sum("total_gv_pct").alias("total_share"),
        F.max("total_gv_pct").alias("peak_share"),
    )
    return start_upserts(totals, target, ["file_id", "asin"], checkpoint, every)


def product_totals(
    target: CatalogTable, files: DataFrame, *, start: date, run_day: date | Column
) -> DataFrame:
    """Aggregate current product totals over the latest report in ``files`` for each closed month."""
    latest_files = reports.collect_latest_files(
        reports.get_candidate_files(files, start, run_day)
    )
    grouped = reports.filter_to_monthly_files(target.read(), latest_files).groupBy(
        "asin"
    )
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_months"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
        F.sum("total_share").alias("total_share"),
        F.max("peak_share").alias("peak_share"),
    )
