"""Data quality audits for traffic reports: truncation, duplicates, schema drift and data drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from bindery.defaults import RUN_DAY
from bindery.functions.missing import null_to_blank
from bindery.functions.numbers import parse_metric
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.running import compute_range_prefixes, with_range_partition_id
from bindery.operators.sketches import (
    build_distinct_sketch,
    estimate_distinct_count,
    merged_sketch,
)
from bindery.plans.traffic.reports import get_current_traffic
from bindery.schemas import TRAFFIC_HEADERS, TRAFFIC_METRICS
from bindery.sources.csv_files import split_csv
from bindery.sources.feeds import make_feed_reader, landed_files, read_feed

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def traffic_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse outcomes per report and metric, including failures and possible sign errors.

    Negatives written with accounting parentheses or the Unicode minus sign parse as positive.
    """
    traffic_rows = repartition_for_parallelism(
        read_feed(spark, data_dir, "traffic_rows")
    )
    cell, outcome = col("cell"), col("outcome")
    classified_cells = traffic_rows.unpivot(
        "file_id", list(TRAFFIC_METRICS), "metric", "cell"
    ).withColumn(
        "outcome",
        when(null_to_blank(cell) == "", "empty")
        .when(isnull(parse_metric(cell)), "failed")
        .when(cell.contains("(") | cell.contains("\N{MINUS SIGN}"), "doubtful")
        .otherwise("sound"),
    )
    failed_value = when(outcome == "failed", cell).alias("failure")

    def count_cells(*outcomes: str) -> Column:
        return F.sum(when(outcome.isin(*outcomes), col("count")).otherwise(0))

    failure_sort_key = when(outcome == "failed", struct(-col("count"), "failure"))
    return (
        classified_cells.groupBy("file_id", "metric", "outcome", failed_value)
        .count()
        .groupBy("file_id", "metric")
        .agg(
            count_cells("empty").alias("n_null"),
            count_cells("sound", "doubtful").alias("n_parsed"),
            count_cells("failed").alias("n_failed"),
            count_cells("doubtful").alias("n_doubtful"),
            min_by("failure", failure_sort_key).alias("top_failure"),
        )
    )


def traffic_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected headers, with file counts and first and last seen times.

    Columns are matched by name, so a 'missing' column silently loads as null and an 'unknown'
    column is silently ignored. A column renamed by the retailer shows up as one of each.
    """
    expected_headers = lit(list(TRAFFIC_HEADERS.values()))
    files = landed_files(spark, data_dir, prefix="traffic/")
    return (
        split_csv(files, preamble=True, heads_only=True)
        .described()
        .withColumnRenamed("header", "found")
        .withColumn("missing", array_except(expected_headers, "found"))
        .withColumn("unknown", array_except("found", expected_headers))
        .unpivot(["file_id", "landed_at"], ["missing", "unknown"], "problem", "headers")
        .withColumn("header", explode("headers"))
        .groupBy("header", "problem")
        .agg(
            count("*").alias("n_files"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            F.min("file_id").alias("example_file_id"),
        )
    )


def traffic_repeated_lines(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count the duplicate rows loaded for each month and sum the view share they add.

    The load does not deduplicate, so product and book totals are inflated by the duplicates' share.
    """
    traffic = get_current_traffic(make_feed_reader(spark, data_dir), run_day)
    occurrences = col("count")
    share = col("total_gv_pct")
    return (
        traffic.groupBy(*traffic.columns)
        .count()
        .groupBy("date")
        .agg(
            F.sum(occurrences).alias("n_rows"),
            F.sum(occurrences - 1).alias("n_repeats"),
            F.sum(occurrences * share).alias("gv_share"),
            F.sum((occurrences - 1) * share).alias("repeated_share"),
        )
    )


def traffic_metric_quantiles(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute the min, max and approximate quantiles per metric and month in a single pass."""
    traffic = get_current_traffic(make_feed_reader(spark, data_dir), run_day)
    summary_exprs = [
        struct(
            count(metric).alias("n_values"),
            F.min(metric).alias("min_value"),
            F.max(metric).alias("max_value"),
            percentile_approx(
                metric, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("points"),
        ).alias(metric)
        for metric in TRAFFIC_METRICS
    ]
    return (
        traffic.groupBy("date")
        .agg(*summary_exprs)
        .unpivot("date", None, "metric", "summary")
        .select("date", "metric", "summary.*")
        .filter(col("n_values") > 0)
        .withColumns(
            {name: get("points", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("points")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per report and cumulatively in arrival order."""
    files = read_feed(spark, data_dir, "traffic_files").select("file_id", "landed_at")
    file_stats = (
        read_feed(spark, data_dir, "traffic_rows")
        .groupBy("file_id")
        .agg(count("*").alias("n_rows"), build_distinct_sketch("asin").alias("sketch"))
    )
    sketches = with_range_partition_id(
        files.join(file_stats, "file_id", "left"), ["landed_at", "file_id"]
    )
    prefix_sketches = compute_range_prefixes(sketches, "sketch", merged_sketch)
    cumulative_window = Window.partitionBy("_range").orderBy("landed_at", "file_id")
    return (
        sketches.unionByName(prefix_sketches, allowMissingColumns=True)
        .select(
            "file_id",
            zeroifnull("n_rows").alias("n_rows"),
            estimate_distinct_count("sketch").alias("asins"),
            estimate_distinct_count(
                merged_sketch("sketch").over(cumulative_window)
            ).alias("asins_so_far"),
        )
        .filter(isnotnull("file_id"))
    )
