"""Traffic rollups from products to books and subjects, without double-counting views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    substring,
    try_divide,
    when,
)

from bindery.defaults import RUN_DAY
from bindery.functions.missing import all_nonblank
from bindery.operators.joins import left_lookup
from bindery.plans.catalog.links_feed import get_feed_asins
from bindery.plans.catalog.merchandising import get_book_subjects
from bindery.plans.traffic.reports import get_current_traffic
from bindery.sources.feeds import make_feed_reader, read_feed


def aggregate_traffic_by_book(traffic: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate traffic by month and book. An ASIN shared by books maps to the smallest ISBN.

    Rows are pre-aggregated by product, so a hot ASIN contributes one row per month to the join.
    """
    asin_to_book = (
        links.filter(all_nonblank("primary_isbn13"))
        .groupBy("asin")
        .agg(F.min("primary_isbn13").alias("primary_isbn13"))
    )
    product_totals = traffic.groupBy("date", "asin").agg(
        count("*").alias("n_rows"),
        F.sum("total_gv_pct").alias("gv_share"),
        F.sum("conv_pctl").alias("conv_total"),
        count("conv_pctl").alias("conv_count"),
    )
    return (
        left_lookup(product_totals, asin_to_book, "asin", null_safe=False)
        .groupBy("date", "primary_isbn13")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("asin").alias("n_asins"),
            F.sum("gv_share").alias("gv_share"),
            try_divide(F.sum("conv_total"), F.sum("conv_count")).alias(
                "mean_conv_pctl"
            ),
        )
    )


def book_monthly_traffic(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return monthly traffic by canonical book. Products not in the links feed get a null ISBN."""
    feed_reader = make_feed_reader(spark, data_dir)
    return aggregate_traffic_by_book(
        get_current_traffic(feed_reader, run_day), get_feed_asins(feed_reader)
    )


def subject_traffic_rollup(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Roll up monthly traffic by subject, by section and overall.

    Each book's share is split evenly among its subjects. The weights are rolled up once per book
    rather than per book and month, and no distinct count is needed.
    """
    subjects = get_book_subjects(read_feed(spark, data_dir, "books"))
    isbn_col = "primary_isbn13"
    section_col = "section"
    bisac_col = "bisac"
    weights = (
        subjects.withColumn(section_col, substring(bisac_col, 1, 3))
        .groupingSets(
            [[isbn_col, section_col, bisac_col], [isbn_col, section_col], [isbn_col]],
            isbn_col,
            section_col,
            bisac_col,
        )
        .agg(F.sum(1 / col("n_subjects")).alias("part"))
    )
    level = when(isnotnull(bisac_col), "subject").when(
        isnotnull(section_col), "section"
    )
    return (
        book_monthly_traffic(spark, data_dir, run_day)
        .filter(isnotnull("gv_share"))
        .join(weights, isbn_col)
        .groupBy(
            "date", level.otherwise("month").alias("level"), section_col, bisac_col
        )
        .agg(
            count("*").alias("n_books"),
            F.sum(expr("gv_share * part")).alias("gv_share"),
        )
    )
