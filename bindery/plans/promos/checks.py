"""Consistency checks of published promotions against the catalog and the workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lower, regexp_replace, when

from bindery.functions.missing import all_nonblank
from bindery.functions.numbers import parse_money
from bindery.operators.joins import anti_join, inner_lookup, left_lookup
from bindery.plans.catalog.books import LINK_COLUMNS
from bindery.plans.catalog.links_feed import get_feed_links
from bindery.plans.promos.grid import planned_offers, promotions
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader

_BOOK_KEY = "primaryisbn13"


def promos_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books promoted at a retailer for which they have no link in the links feed.

    ``shop`` is the lowercased retailer name with spaces and punctuation removed. ``reason`` is
    'shop_not_in_feed' if no book has a link at that retailer, 'unknown_isbn' if the book is not in
    the catalog (usually a typo), and 'no_link' otherwise.
    """
    feeds = make_feed_reader(spark, data_dir)
    retailer_key = regexp_replace(lower("retailer"), r"[^\p{L}\p{N}]", "").alias("shop")
    promo_summary = (
        promotions(feeds)
        .filter(all_nonblank(_BOOK_KEY, "retailer"))
        .groupBy(_BOOK_KEY, retailer_key)
        .agg(count("*").alias("n_promotions"), F.max("start_date").alias("last_start"))
    )
    links = get_feed_links(feeds).filter(all_nonblank(*LINK_COLUMNS))
    link_keys = materialize(
        links.select(col("primary_isbn13").alias(_BOOK_KEY), retailer_key),
        "linked-shops",
    )
    known_shops = link_keys.selectExpr("shop", "true AS carried").distinct()
    known_books = (
        feeds("books")
        .selectExpr(f"primary_isbn AS {_BOOK_KEY}", "true AS known")
        .distinct()
    )
    reason = (
        when(isnull("carried"), "shop_not_in_feed")
        .when(isnull("known"), "unknown_isbn")
        .otherwise("no_link")
    )
    unlinked = anti_join(promo_summary, link_keys, [_BOOK_KEY, "shop"])
    flagged = left_lookup(
        left_lookup(unlinked, known_books, _BOOK_KEY), known_shops, "shop"
    )
    return flagged.withColumn("reason", reason).drop("carried", "known")


def promos_without_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find US promotions priced at or above the book's list price.

    If a book's documents have different list prices, the highest is used. Free books are excluded.
    """
    feeds = make_feed_reader(spark, data_dir)
    list_prices = (
        feeds("books")
        .filter(all_nonblank("primary_isbn"))
        .groupBy(col("primary_isbn").alias(_BOOK_KEY))
        .agg(F.max(parse_money("price")).alias("list_price"))
        .filter(col("list_price") > 0)
    )
    us_promos = (
        promotions(feeds)
        .filter(col("country") == "US")
        .select(_BOOK_KEY, "campaign", "start_date", "end_date", "promo_price")
        .distinct()
    )
    return inner_lookup(us_promos, list_prices, _BOOK_KEY).filter(
        "promo_price >= list_price"
    )


def unplanned_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid rows created only by pooling, with no workbook row for that offer and shop."""
    feeds = make_feed_reader(spark, data_dir)
    planned = planned_offers(feeds("promo_rows"))
    return anti_join(promotions(feeds), planned, planned.columns)
