"""Reports of catalog data issues to fix at the source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from bindery.defaults import RUN_DAY
from bindery.functions.missing import all_nonblank
from bindery.functions.text import fold_ascii
from bindery.operators.joins import anti_join, left_lookup
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.reconcile import expand_aliases, backfill_from_lookup
from bindery.plans.catalog.books import explode_links, with_links
from bindery.plans.catalog.links_feed import get_feed_asins
from bindery.plans.catalog.newsletters import newsletter_links
from bindery.plans.traffic.reports import get_current_traffic
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader, read_feed

_BOOK_KEY = "primary_isbn13"


def blank_link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the publisher's own books with blank links and count the newsletter links for each.

    Books with no newsletter links are published without a retailer and need a link added manually.
    """
    books = repartition_for_parallelism(
        read_feed(spark, data_dir, "books")
    ).withColumnRenamed("primary_isbn", _BOOK_KEY)
    books = books.filter(isnull("partner_title") & all_nonblank(_BOOK_KEY))
    blank_link_counts = (
        explode_links(with_links(books), _BOOK_KEY)
        .filter(col("product_uri") == "")
        .groupBy(_BOOK_KEY, "product_uri")
        .agg(count("*").alias("n_blank_links"))
    )
    link_lookup = newsletter_links(spark, data_dir)
    return (
        backfill_from_lookup(
            blank_link_counts, link_lookup, _BOOK_KEY, ["product_uri"], "product_uri"
        )
        .groupBy(_BOOK_KEY, "n_blank_links")
        .agg(count_if(all_nonblank("product_uri")).alias("n_newsletter_links"))
    )


def retired_asin_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired ASIN to its redirect target: the book's smallest active ASIN, if any.

    An ASIN that is still active for the same book needs no redirect.
    """
    asins = get_feed_asins(make_feed_reader(spark, data_dir)).filter(
        all_nonblank(_BOOK_KEY, "asin")
    )
    asin_states = asins.groupBy(_BOOK_KEY, "asin").agg(
        (F.max("asin_active") == 1).alias("active")
    )
    asin_states = materialize(asin_states, "asin-states")
    target_asin = F.min(when(col("active"), col("asin")))
    books = asin_states.groupBy(_BOOK_KEY).agg(
        target_asin.alias("asin"), target_asin.alias("active_asin")
    )
    return expand_aliases(books, asin_states.filter("not active"), _BOOK_KEY, "asin")


def unclaimed_products(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """List products whose traffic is not attributed to any book, with suggested matches.

    A book is suggested if it is the only match on ASIN, ignoring case and padding ('asin'), or
    failing that, the only match on the product's latest title ('title').
    """
    feeds = make_feed_reader(spark, data_dir)
    known_asins = materialize(
        get_feed_asins(feeds).filter(all_nonblank(_BOOK_KEY)), "claimed-asins"
    )
    title_sort_key = when(isnotnull("title"), struct("date", "title"))
    products = (
        get_current_traffic(feeds, run_day)
        .filter(isnotnull("asin"))
        .groupBy("asin")
        .agg(
            max_by("title", title_sort_key).alias("title"),
            F.max("date").alias("last_month"),
            F.sum("total_gv_pct").alias("total_share"),
        )
    )
    unmatched = anti_join(products, known_asins, "asin")
    for match_column, source in (("asin", known_asins), ("title", feeds("pricing"))):
        keyed = unmatched.withColumn("key", fold_ascii(match_column))
        unmatched = left_lookup(
            keyed, _build_unique_book_lookup(source, match_column), "key"
        )
    matched_by = when(isnotnull("by_asin"), "asin").when(isnotnull("by_title"), "title")
    return unmatched.select(
        *products.columns,
        coalesce("by_asin", "by_title").alias("suggested_isbn13"),
        matched_by.alias("matched_by"),
    )


def _build_unique_book_lookup(df: DataFrame, column: str) -> DataFrame:
    """Map each normalized value of ``column`` to its book, or to null if it matches several."""
    unique_isbn = when(F.min(_BOOK_KEY) == F.max(_BOOK_KEY), F.min(_BOOK_KEY)).alias(
        f"by_{column}"
    )
    return (
        df.filter(all_nonblank(column, _BOOK_KEY))
        .groupBy(fold_ascii(column).alias("key"))
        .agg(unique_isbn)
    )
