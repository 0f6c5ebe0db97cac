"""Select one valid traffic report per month and parse its rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_csv,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from bindery.defaults import RUN_DAY, TRAFFIC_START
from bindery.functions.dates import (
    days_between,
    parse_file_date,
    format_period,
    parse_report_period_start,
)
from bindery.functions.missing import blank_to_null
from bindery.functions.numbers import parse_metric
from bindery.operators.columns import with_columns_no_pushdown
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.periods import is_closed_month, find_missing_periods
from bindery.schemas import DATE, DOUBLE, STRING, TRAFFIC_METRICS, build_schema
from bindery.sources.feeds import FeedReader, read_feed

# Zero-based index of the preamble field that holds the reporting period.
PERIOD_FIELD_INDEX = 6

ACCEPTED = "accepted"

TRAFFIC_MONTHLY_SCHEMA = build_schema(
    date=DATE, asin=STRING, title=STRING, **dict.fromkeys(TRAFFIC_METRICS, DOUBLE)
)

# Month -> selected file ID. Its size is bounded by the number of months, regardless of file count.
FileIdsByMonth = dict[date, int]


def validate_report_period(
    files: DataFrame, file_name_col: str = "file_name"
) -> DataFrame:
    """Add the requested ``file_date``, the preamble's ``stated_date`` and a validation ``verdict``.

    The retailer's portal sometimes returns the report for a different month.
    """
    preamble_schema = ", ".join(
        f"field_{index} string" for index in range(PERIOD_FIELD_INDEX + 1)
    )
    period = from_csv("preamble", preamble_schema, {"escape": '"'})[
        f"field_{PERIOD_FIELD_INDEX}"
    ]
    validation_status = (
        when(isnull("file_date"), "bad_name")
        .when(isnull("stated_date"), "bad_preamble")
        .when(col("file_date") != col("stated_date"), "wrong_period")
        .otherwise(ACCEPTED)
    )
    files_with_dates = with_columns_no_pushdown(
        files,
        file_date=parse_file_date(file_name_col),
        stated_date=parse_report_period_start(period),
    )
    return files_with_dates.withColumn("verdict", validation_status)


def get_candidate_files(
    files: DataFrame, start: date, run_day: date | Column, check_period: bool = True
) -> DataFrame:
    """Return ``(date, file_id, landed_at)`` for every file eligible to load for a closed month."""
    validated_files = validate_report_period(files)
    eligible_files = (
        validated_files.filter(col("verdict") == ACCEPTED)
        if check_period
        else validated_files
    )
    closed_month_files = eligible_files.filter(
        is_closed_month("file_date", start, run_day)
    )
    return closed_month_files.select(
        col("file_date").alias("date"), "file_id", "landed_at"
    )


def collect_latest_files(candidate_files: DataFrame) -> FileIdsByMonth:
    """Collect the ID of the last file to arrive for each month."""
    return dict(
        candidate_files.groupBy("date")
        .agg(max_by("file_id", _arrival_sort_key()))
        .collect()
    )


def collect_earliest_files(candidate_files: DataFrame) -> FileIdsByMonth:
    """Collect the ID of the first file to arrive for each month."""
    return dict(
        candidate_files.groupBy("date")
        .agg(min_by("file_id", _arrival_sort_key()))
        .collect()
    )


def parse_report_columns() -> list[Column]:
    """Return expressions that parse a report row's product fields and eleven metrics."""
    product_cols = [blank_to_null(name).alias(name) for name in ("asin", "title")]
    return [
        *product_cols,
        *(parse_metric(metric).alias(metric) for metric in TRAFFIC_METRICS),
    ]


def filter_to_monthly_files(
    df: DataFrame, file_ids_by_month: FileIdsByMonth
) -> DataFrame:
    """Filter to rows from the selected files and add each file's month as ``date``.

    The file ID filter is pushed down to the scan, so other files are skipped and no join is needed.
    """
    selected_rows = df.filter(col("file_id").isin(list(file_ids_by_month.values())))
    map_entries = ", ".join(
        f"{file_id}L, DATE '{month}'" for month, file_id in file_ids_by_month.items()
    )
    return selected_rows.withColumn(
        "date", expr(f"CAST(map({map_entries}) AS map<bigint, date>)[file_id]")
    )


def build_monthly_traffic(
    traffic_rows: DataFrame, file_ids_by_month: FileIdsByMonth
) -> DataFrame:
    """Parse rows from the selected files into ``TRAFFIC_MONTHLY_SCHEMA``."""
    return filter_to_monthly_files(traffic_rows, file_ids_by_month).select(
        "date", *parse_report_columns()
    )


def get_current_traffic(feed_reader: FeedReader, run_day: date = RUN_DAY) -> DataFrame:
    """Return the rows that the monthly traffic job would load into an empty table."""
    file_ids_by_month = collect_latest_files(
        get_candidate_files(feed_reader("traffic_files"), TRAFFIC_START, run_day)
    )
    return build_monthly_traffic(
        repartition_for_parallelism(feed_reader("traffic_rows")), file_ids_by_month
    )


def with_row_counts(files: DataFrame, traffic_rows: DataFrame) -> DataFrame:
    """Add each file's row count as ``n_rows``."""
    row_counts = traffic_rows.groupBy("file_id").agg(count("*").alias("n_rows"))
    return files.join(row_counts, "file_id", "left").fillna(0, "n_rows")


def missing_months(
    spark: SparkSession,
    data_dir: str,
    start: date = TRAFFIC_START,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Return closed months that lack a valid, non-empty report, with the file names to request."""
    files = validate_report_period(read_feed(spark, data_dir, "traffic_files"))
    files_with_counts = with_row_counts(
        files, read_feed(spark, data_dir, "traffic_rows")
    )
    valid_files = files_with_counts.filter(
        (col("verdict") == ACCEPTED) & (col("n_rows") > 0)
    )
    missing_periods = find_missing_periods(
        valid_files.withColumnRenamed("file_date", "date"), start, run_day
    )
    return missing_periods.withColumns(
        {
            "label": format_period("date", "MMMM yyyy"),
            "file_name": format_period("date", "yyyyMMdd", "traffic_%s.csv"),
            "age_days": days_between("date", lit(run_day)),
        }
    )


def _arrival_sort_key() -> Column:
    return struct("landed_at", "file_id")
