"""Deal performance: cost, sales, traffic lift and reconciliation with retailer promotions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    try_sum,
    when,
    year,
    zeroifnull,
)

from bindery.defaults import RUN_DAY
from bindery.functions.missing import blank_to_null, all_nonblank
from bindery.operators.intervals import join_covering_ranges
from bindery.operators.joins import inner_lookup, left_lookup
from bindery.plans.catalog.links_feed import get_feed_asins
from bindery.plans.deals.report import current_deals
from bindery.plans.deals.values import COMPLETED, latest_campaigns
from bindery.plans.promos.grid import promotions
from bindery.plans.traffic.books import aggregate_traffic_by_book
from bindery.plans.traffic.reports import get_current_traffic
from bindery.schemas import MARKETS
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader, read_feed

# Number of months before the deal month that form the traffic baseline.
BASELINE_MONTHS = 3


def deal_market_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach, clicks and sales of completed deals by market, category and year."""
    market_metrics = [
        struct(
            lit(market).alias("market"),
            col(f"estimated_{market}_subscribers").alias("reach"),
            col(f"total_clicks_{market}").alias("clicks"),
            col(f"total_sales_{market}").alias("sales"),
        )
        for market in MARKETS
    ]
    return (
        latest_campaigns(read_feed(spark, data_dir, "deal_rows"))
        .filter(col("state") == COMPLETED)
        .select("category", "featured_date", inline(array(*market_metrics)))
        .filter((col("reach") > 0) & isnotnull("clicks"))
        .groupBy("market", "category", year("featured_date").alias("featured_year"))
        .agg(
            count("*").alias("n_campaigns"),
            try_sum("reach").alias("subscribers"),
            try_sum("clicks").alias("total_clicks"),
            F.sum("sales").alias("total_sales"),
        )
        .withColumn("click_rate", col("total_clicks") / col("subscribers"))
    )


def deal_book_returns(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compute cost and sales per book, allocating each completed campaign equally across its books.

    Campaigns with no book are grouped under a null ISBN, so totals reconcile with campaign totals.
    """
    feeds = make_feed_reader(spark, data_dir)
    sales = sum(zeroifnull(f"total_sales_{market}") for market in MARKETS)
    campaign_books = materialize(
        current_deals(feeds, get_feed_asins(feeds), run_day)
        .filter(isnotnull("campaign_id") & (col("state") == COMPLETED))
        .groupBy("campaign_id", blank_to_null("isbn13").alias("isbn13"))
        .agg(F.max(zeroifnull("deal_cost")).alias("cost"), F.max(sales).alias("sales")),
        "campaign-books",
    )
    campaign_totals = campaign_books.groupBy("campaign_id").agg(
        count("isbn13").alias("n_books"),
        F.max("cost").cast("double").alias("cost"),
        F.max("sales").cast("double").alias("sales"),
    )
    allocation_divisor = greatest("n_books", lit(1))
    total_cost = col("total_cost")
    return (
        inner_lookup(
            campaign_books.select("campaign_id", "isbn13"),
            campaign_totals,
            "campaign_id",
        )
        .filter(isnotnull("isbn13") | (col("n_books") == 0))
        .groupBy("isbn13")
        .agg(
            count("*").alias("n_campaigns"),
            F.sum(col("cost") / allocation_divisor).alias("total_cost"),
            F.sum(col("sales") / allocation_divisor).alias("total_sales"),
        )
        .withColumn(
            "sales_per_cost", when(total_cost > 0, col("total_sales") / total_cost)
        )
    )


def deal_traffic_lift(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compare each book's view share in the month of a completed deal with its trailing average."""
    feeds = make_feed_reader(spark, data_dir)
    asins = materialize(get_feed_asins(feeds), "feed-asins")
    deal_months = (
        _filter_deals_with_isbn_and_date(current_deals(feeds, asins, run_day))
        .filter(col("state") == COMPLETED)
        .groupBy("isbn13", trunc("featured_date", "month").alias("deal_month"))
        .agg(count_distinct("campaign_id").alias("n_campaigns"))
    )
    traffic = aggregate_traffic_by_book(get_current_traffic(feeds, run_day), asins)
    months_back = col("months_back")
    base_share = col("base_share")
    prior_share = when(months_back > 0, col("gv_share"))
    return (
        deal_months.withColumn(
            "months_back", explode(lit(list(range(BASELINE_MONTHS + 1))))
        )
        .withColumn("date", add_months("deal_month", -months_back))
        .join(
            traffic.withColumnRenamed("primary_isbn13", "isbn13"),
            ["isbn13", "date"],
            "left",
        )
        .groupBy("isbn13", "deal_month", "n_campaigns")
        .agg(
            F.max(when(months_back == 0, col("gv_share"))).alias("deal_share"),
            avg(prior_share).alias("base_share"),
            count(prior_share).cast("int").alias("base_months"),
        )
        .withColumn("lift", when(base_share > 0, col("deal_share") / base_share))
    )


def deal_promo_match(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Check whether each deal's book had a US promotion at the deal price on the featured date."""
    feeds = make_feed_reader(spark, data_dir)
    join_keys = ["isbn13", "featured_date"]
    valid_deals = _filter_deals_with_isbn_and_date(
        current_deals(feeds, get_feed_asins(feeds), run_day)
    )
    deal_prices = valid_deals.select("campaign_id", *join_keys, "deal_price_us")
    deals = materialize(deal_prices.distinct(), "deals")
    us_promos = (
        promotions(feeds)
        .filter(col("country") == "US")
        .withColumns(
            {"isbn13": col("primaryisbn13"), "retailer": blank_to_null("retailer")}
        )
        .select("isbn13", "start_date", "end_date", "retailer", "promo_price")
    )
    matched_promos = join_covering_ranges(deals, us_promos, *join_keys).drop(
        "start_date", "end_date"
    )
    active_promos = materialize(matched_promos.distinct(), "running-promotions")
    promo_summary = active_promos.groupBy(*join_keys).agg(
        count_distinct("retailer").alias("n_retailers"),
        F.min("promo_price").alias("lowest_price"),
    )
    promo_prices = active_promos.selectExpr(
        *join_keys, "promo_price AS deal_price_us", "true AS offered"
    )
    status = (
        when(isnull("n_retailers"), "no_promo")
        .when(col("offered"), "same_price")
        .otherwise("other_price")
    )
    enriched_deals = left_lookup(deals, promo_summary, join_keys)
    return (
        left_lookup(
            enriched_deals,
            promo_prices.distinct(),
            [*join_keys, "deal_price_us"],
            null_safe=False,
        )
        .withColumn("status", status)
        .fillna(0, "n_retailers")
        .drop("offered")
    )


def _filter_deals_with_isbn_and_date(deals: DataFrame) -> DataFrame:
    return deals.filter(all_nonblank("isbn13") & isnotnull("featured_date"))
