"""Normalising and flattening book documents. Nothing here needs a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    map_keys,
    regexp_substr,
    size,
    try_variant_get,
    when,
)

from bindery.functions.flags import bool_flag, presence_flag, yes_no_flag
from bindery.functions.links import (
    normalize_links,
    parse_sites,
    coalesce_site_links,
    placeholder_links,
)
from bindery.functions.missing import sentinels_to_blank, null_to_blank
from bindery.functions.numbers import parse_int
from bindery.functions.slugs import slugify
from bindery.functions.text import first_or_default, strip_html
from bindery.operators.columns import with_columns_no_pushdown
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.unnest import explode_records
from bindery.sources.feeds import read_feed

# The sites whose retailer links a book may use, in order of preference.
LINK_SITE_IDS = ("6", "1")

LINK_COLUMNS = ("retailer", "product_uri")

# The book attribute columns in the published feeds, in output order.
ATTRIBUTE_COLUMNS = (
    "title",
    "primary_isbn13",
    "asin",
    "apple_ean",
    "google_id",
    "publisher",
    "territories",
    "marketingservices",
    "publicdomain",
    "page_count",
    "bundle",
    "print",
    "partner_title",
    "bisac_status",
    "pub_date",
    "live_date",
    "us_list_price",
    "series_name",
    "volume",
    "award_winner",
    "legacy_slugs",
    "image",
    "description",
    "libraryprice",
    "reviewquote",
)


def with_attributes(books: DataFrame) -> DataFrame:
    """Derive and normalise the ``ATTRIBUTE_COLUMNS`` that the feeds publish.

    ``award_winner`` is left unchanged, because the links feed distinguishes rows by its raw value.
    """
    return books.withColumns(
        {
            "primary_isbn13": col("primary_isbn"),
            "live_date": col("onsaledate"),
            "us_list_price": col("price"),
            "apple_ean": parse_int("apple_ean"),
            "page_count": parse_int("page_count"),
            "volume": parse_int("volume"),
            "partner_title": presence_flag("partner_title"),
            "bundle": yes_no_flag("bundle", otherwise="N"),
            "marketingservices": yes_no_flag("marketingservices", otherwise="N"),
            "publicdomain": yes_no_flag("publicdomain", otherwise=None),
            "libraryprice": yes_no_flag("libraryprice", otherwise=col("libraryprice")),
            "legacy_slugs": build_slug(),
            "description": strip_html("description"),
            "reviewquote": null_to_blank("reviewquote"),
        }
    )


def build_slug() -> Column:
    """Build the URL slug, preferring a legacy slug over the title to keep old links working."""
    return first_or_default("legacy_slugs", slugify("title"))


def has_legacy_slug() -> Column:
    """Return whether ``build_slug`` uses a legacy slug."""
    return isnotnull(get("legacy_slugs", 0))


def extract_main_section() -> Column:
    """Extract the three-letter prefix of the first BISAC code, or null if the code is malformed."""
    return regexp_substr(get("bisacs", 0), lit(r"\A[A-Z]{3}(?=\d{6}\z)"))


def with_links(books: DataFrame) -> DataFrame:
    """Add each document's link list as ``links``, and its parsed source JSON as ``sites``.

    A list that is present but empty stays empty, which excludes the book from the links feed. A
    book with no link data gets one blank link, which can be backfilled from the newsletter; a book
    with links for other sites only gets one null link, which cannot.
    """
    n_sites = array_size(
        map_keys(try_variant_get("sites", "$", "map<string, variant>"))
    )
    default_links = (
        when(n_sites == 0, array())
        .when(n_sites > 0, placeholder_links(None))
        .otherwise(placeholder_links(""))
    )
    parsed = books.withColumn(
        "sites", parse_sites("retailer_site_links", LINK_SITE_IDS)
    )
    return parsed.withColumn(
        "links", coalesce(coalesce_site_links("sites", LINK_SITE_IDS), default_links)
    )


def explode_links(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``links`` into one row per link with ``columns``, position, retailer and URL."""
    return explode_records(df, "links", *columns).select(
        *columns, "position", *normalize_links()
    )


def with_linkless_flag(books: DataFrame) -> DataFrame:
    """Flag documents with an empty link list as ``linkless``; ``sites`` is reliable only for those.

    JSON without an empty array or object cannot yield an empty list, so it is not parsed.
    """
    raw_json = col("retailer_site_links")
    candidate_json = when(raw_json.rlike(r"[\[{]\s*[\]}]"), raw_json)
    parsed = with_links(books.withColumn("retailer_site_links", candidate_json))
    return with_columns_no_pushdown(parsed, linkless=size("links") == 0).drop(
        "retailer_site_links", "links"
    )


def explode_subjects(books: DataFrame) -> DataFrame:
    """Return one row per document and BISAC code, replacing nulls and sentinel values with ''."""
    exploded = books.select(explode("bisacs").alias("bisac"), "title", "primary_isbn")
    cleaned = exploded.select(
        [null_to_blank(sentinels_to_blank(name)) for name in exploded.columns]
    )
    return cleaned.toDF("bisac", "title", "primary_isbn13")


def book_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with normalised flags, integers, slugs and plain-text descriptions."""
    books = with_attributes(
        repartition_for_parallelism(read_feed(spark, data_dir, "books"))
    )
    return books.withColumn("award_winner", bool_flag("award_winner")).select(
        "doc_id", *ATTRIBUTE_COLUMNS
    )


def book_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's URL slug and its origin, either 'legacy' or 'title'."""
    origin = when(has_legacy_slug(), "legacy").otherwise("title")
    books = read_feed(spark, data_dir, "books")
    return books.select("doc_id", build_slug().alias("slug"), origin.alias("origin"))


def book_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and retailer link, with the link's position in the list."""
    books = with_links(repartition_for_parallelism(read_feed(spark, data_dir, "books")))
    return explode_links(books, "doc_id", "primary_isbn").select(
        "doc_id", "position", col("primary_isbn").alias("primary_isbn13"), *LINK_COLUMNS
    )
