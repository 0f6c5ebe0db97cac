"""Product traffic over time. A product's share is its proportion of all page views in a month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    desc,
    equal_null,
    isnotnull,
    lag,
    row_number,
    struct,
    when,
)

from bindery.defaults import RUN_DAY
from bindery.functions.dates import month_number
from bindery.plans.traffic.reports import get_current_traffic
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader

TOP_N_PRODUCTS = 20


def aggregate_product_shares(traffic: DataFrame) -> DataFrame:
    """Sum view share by product and month, which bounds the size of per-product windows."""
    product_traffic = traffic.filter(isnotnull("asin"))
    return product_traffic.groupBy("asin", "date").agg(
        F.sum("total_gv_pct").alias("gv_share")
    )


def traffic_trends(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each product's monthly view share with trend metrics.

    Includes the prior-month and prior-year shares, a three-month moving average, and the number of
    consecutive months in which the product has appeared.
    """
    product_window = Window.partitionBy("asin").orderBy("month")

    def average_share(start_offset: int, end_offset: int) -> Column:
        return avg("gv_share").over(
            product_window.rangeBetween(start_offset, end_offset)
        )

    month = col("month")
    is_streak_start = ~equal_null(lag(month).over(product_window), month - 1)
    return (
        aggregate_product_shares(
            get_current_traffic(make_feed_reader(spark, data_dir), run_day)
        )
        .withColumn("month", month_number("date"))
        .withColumn("run_start", when(is_streak_start, month))
        .select(
            "asin",
            "date",
            "gv_share",
            average_share(-1, -1).alias("prior_month_share"),
            average_share(-12, -12).alias("prior_year_share"),
            average_share(-2, 0).alias("mean_3_months"),
            (month - F.max("run_start").over(product_window) + 1).alias("run_months"),
        )
    )


def traffic_top_products(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the 20 most viewed products per month, with their rank in the prior month.

    To avoid ranking a full month, each task keeps only its local top N, and prior ranks are
    computed by counting higher-ranked products. Broadcasts hold at most 20 rows per month.
    """
    shares = aggregate_product_shares(
        get_current_traffic(make_feed_reader(spark, data_dir), run_day)
    ).dropna()
    shares = materialize(
        shares.withColumn("gv_share", F.round("gv_share", 4)), "shares"
    )
    rank_window = Window.partitionBy("date").orderBy(desc("gv_share"), "asin")
    ranked = shares.withColumn("position", row_number().over(rank_window))
    top_products = materialize(
        ranked.filter(col("position") <= TOP_N_PRODUCTS), "leaders"
    )

    sort_key = struct((-col("gv_share")).alias("deficit"), "asin").alias("own")
    prior_month = shares.select(add_months("date", 1).alias("date"), "asin", sort_key)
    top_product_prior_keys = prior_month.join(
        broadcast(top_products), ["date", "asin"], "left_semi"
    )
    prior_ranks = (
        prior_month.select("date", col("own").alias("rival"))
        .join(broadcast(top_product_prior_keys), "date")
        .filter(col("rival") <= col("own"))
        .groupBy("date", "asin")
        .agg(count("*").alias("previous_position"))
    )
    return top_products.join(prior_ranks, ["date", "asin"], "left").select(
        "date", "position", "asin", "gv_share", "previous_position"
    )
