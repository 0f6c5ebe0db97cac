"""The book scorecard: one row per book with summary metrics from every feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, min_by

from bindery.functions.missing import all_nonblank
from bindery.plans.catalog.books import explode_subjects
from bindery.plans.catalog.links_feed import get_feed_asins, get_feed_links
from bindery.plans.deals.report import current_deals
from bindery.plans.promos.grid import promotions
from bindery.plans.traffic.books import aggregate_traffic_by_book
from bindery.plans.traffic.reports import get_current_traffic
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader

_BOOK_KEY = "primary_isbn13"


def book_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each book's subjects, ASINs, retailers, promotions, deals and latest traffic.

    Each feed is aggregated to one row per book before joining to avoid fan-out.
    """
    feeds = make_feed_reader(spark, data_dir)
    asins = materialize(get_feed_asins(feeds), "feed-asins")
    promos_by_book = promotions(feeds).groupBy(col("primaryisbn13").alias(_BOOK_KEY))
    deals_by_book = current_deals(feeds, asins).groupBy(col("isbn13").alias(_BOOK_KEY))
    traffic_by_book = aggregate_traffic_by_book(
        get_current_traffic(feeds), asins
    ).groupBy(_BOOK_KEY)
    metric_dfs = [
        _count_distinct_non_empty(
            explode_subjects(feeds("books")), "bisac", "n_subjects"
        ),
        _count_distinct_non_empty(asins, "asin", "n_asins"),
        _count_distinct_non_empty(get_feed_links(feeds), "retailer", "n_retailers"),
        promos_by_book.agg(count_distinct("start_date").alias("n_promo_starts")),
        deals_by_book.agg(
            count_distinct("campaign_id").alias("n_deals"),
            F.max("featured_date").alias("last_featured"),
        ),
        traffic_by_book.agg(
            F.max("date").alias("last_traffic_month"),
            max_by("gv_share", "date").alias("last_gv_share"),
        ),
    ]
    scorecard = (
        feeds("books")
        .filter(all_nonblank("primary_isbn"))
        .groupBy(col("primary_isbn").alias(_BOOK_KEY))
        .agg(min_by("title", "doc_id").alias("title"))
    )
    for metric_df in metric_dfs:
        scorecard = scorecard.join(metric_df, _BOOK_KEY, "left")
    return scorecard.fillna(
        0, ["n_subjects", "n_asins", "n_retailers", "n_promo_starts", "n_deals"]
    )


def _count_distinct_non_empty(df: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        df.filter(all_nonblank(column))
        .groupBy(_BOOK_KEY)
        .agg(count_distinct(column).alias(alias))
    )
