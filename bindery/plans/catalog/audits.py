"""Data quality reports on missing, duplicate and conflicting records in the catalog sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    map_values,
    min_by,
    sha2,
    struct,
    try_add,
    try_variant_get,
    unhex,
    when,
    zeroifnull,
)

from bindery.functions.links import get_site_links
from bindery.functions.missing import all_nonblank
from bindery.functions.numbers import parse_int
from bindery.operators.joins import left_lookup, semi_join
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.plans.catalog.books import (
    ATTRIBUTE_COLUMNS,
    LINK_SITE_IDS,
    has_legacy_slug,
    build_slug,
    with_attributes,
    with_linkless_flag,
)
from bindery.plans.catalog.identifiers import get_asin_listings, resolve_canonical_asins
from bindery.plans.catalog.newsletters import newsletter_links
from bindery.sources.feeds import make_feed_reader, read_feed


def asin_source_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retired ASINs with the retailer's listings for each (ISBN, ASIN) pair.

    A pair has status 'conflict' when it is both retired and actively listed.
    """
    retired = read_feed(spark, data_dir, "kep_titles").selectExpr(
        "isbn13", "asin_kep AS asin", "true AS retired"
    )
    listed = read_feed(spark, data_dir, "retail_catalog").selectExpr(
        "reference_id AS isbn13", "asin", "false AS retired", "activate"
    )
    status = (
        when(col("n_catalog") == 0, "kep_only")
        .when(col("n_kep") == 0, "catalog_only")
        .when(col("n_active") > 0, "conflict")
        .otherwise("agreed")
    )
    return (
        retired.unionByName(listed, allowMissingColumns=True)
        .groupBy("isbn13", "asin")
        .agg(
            count_if("retired").alias("n_kep"),
            count_if(~col("retired")).alias("n_catalog"),
            count_if(col("activate") == 1).alias("n_active"),
        )
        .withColumn("status", status)
    )


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISBNs, titles and ASINs that map to multiple books and so cause join fan-out."""
    feeds = make_feed_reader(spark, data_dir)
    editions = feeds("pricing").withColumnRenamed("isbn13", "isbn")
    by_edition = editions.unpivot(
        "primary_isbn13", ["isbn", "title"], "kind", "identifier"
    )
    by_asin = resolve_canonical_asins(feeds).unpivot(
        "primary_isbn13", "asin", "kind", "identifier"
    )
    return (
        by_edition.union(by_asin)
        .filter(all_nonblank("identifier", "primary_isbn13"))
        .distinct()
        .groupBy("kind", "identifier")
        .agg(
            count("*").alias("n_primaries"),
            F.min("primary_isbn13").alias("least_primary"),
            F.max("primary_isbn13").alias("greatest_primary"),
        )
        .filter(col("n_primaries") > 1)
    )


def orphan_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retired and listed ASINs missing from the links feed, with the reason for each."""
    feeds = make_feed_reader(spark, data_dir)
    books = (
        feeds("books")
        .groupBy(col("primary_isbn").alias("primary_isbn13"))
        .agg(bool_or(isnull("partner_title")).alias("own_book"))
    )
    crosswalk = feeds("pricing").select("isbn13", "primary_isbn13").dropna()
    editions = (
        left_lookup(crosswalk, books, "primary_isbn13")
        .groupBy("isbn13")
        .agg(lit(True).alias("mapped"), bool_or("own_book").alias("own_book"))
    )
    listings = get_asin_listings(feeds)
    listing_counts = listings.groupBy(*listings.columns).agg(count("*").alias("n_rows"))
    reason = (
        when(~col("complete"), "incomplete")
        .when(isnull("mapped"), "unmapped")
        .when(isnull("own_book"), "no_book")
        .when(~col("own_book"), "partner_only")
    )
    return (
        left_lookup(listing_counts, editions, "isbn13")
        .select("source", "asin", "isbn13", reason.alias("reason"), "n_rows")
        .filter(isnotnull("reason"))
    )


def books_missing_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents excluded from the feed by an empty link list, and count possible fallbacks.

    Counts each document's links for other sites and its distinct newsletter links.
    """
    site_reasons = [
        when(isnotnull(get_site_links("sites", site)), f"site_{site}")
        for site in LINK_SITE_IDS
    ]
    default_reason = when(
        isnotnull(get_site_links("sites", None)), "bare_array"
    ).otherwise("empty_object")
    link_arrays = map_values(
        try_variant_get("sites", "$", "map<string, array<variant>>")
    )
    n_other_links = zeroifnull(array_size(flatten(array_compact(link_arrays))))
    missing = (
        with_linkless_flag(
            repartition_for_parallelism(read_feed(spark, data_dir, "books"))
        )
        .filter("linkless")
        .select(
            "doc_id",
            col("primary_isbn").alias("primary_isbn13"),
            coalesce(*site_reasons, default_reason).alias("reason"),
            n_other_links.cast("bigint").alias("n_other_links"),
        )
    )
    newsletter_counts = (
        newsletter_links(spark, data_dir)
        .filter(all_nonblank("product_uri"))
        .groupBy("primary_isbn13")
        .agg(count_distinct("product_uri").alias("n_newsletter_links"))
    )
    return left_lookup(missing, newsletter_counts, "primary_isbn13").fillna(
        0, "n_newsletter_links"
    )


def book_document_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published attributes with conflicting values across a book's documents.

    The links feed duplicates all of a book's rows for each variant. ``majority_doc_id`` is the
    first document with the most frequent value; null counts as a value.
    """
    book_key = "primary_isbn13"
    books = read_feed(spark, data_dir, "books").filter(all_nonblank("primary_isbn"))
    duplicates = books.groupBy("primary_isbn").count().filter("count > 1")
    string_columns = [col(name).cast("string") for name in ATTRIBUTE_COLUMNS]
    # Descriptions are long, so hash the values to reduce shuffle size.
    variants = (
        with_attributes(
            semi_join(repartition_for_parallelism(books), duplicates, "primary_isbn")
        )
        .select("doc_id", *string_columns)
        .unpivot(["doc_id", book_key], None, "attribute", "value")
        .groupBy(book_key, "attribute", unhex(sha2("value", 256)))
        .agg(count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    )
    return (
        variants.groupBy(book_key, "attribute")
        .agg(
            F.sum("n").alias("n_documents"),
            count("*").alias("n_values"),
            min_by("doc_id", struct(-col("n"), "doc_id")).alias("majority_doc_id"),
        )
        .filter(col("n_values") > 1)
    )


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URL slugs shared by multiple books."""
    per_book = (
        read_feed(spark, data_dir, "books")
        .filter(all_nonblank("primary_isbn"))
        .groupBy(build_slug().alias("slug"), "primary_isbn")
        .agg(
            count("*").alias("n_documents"),
            count_if(has_legacy_slug()).alias("n_legacy"),
        )
    )
    return (
        per_book.groupBy("slug")
        .agg(
            count("*").alias("n_books"),
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_legacy").alias("n_legacy"),
            F.min("primary_isbn").alias("first_isbn"),
        )
        .filter(col("n_books") > 1)
    )


def series_volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' missing volumes and volume numbers shared by multiple books."""
    volume = col("volume")
    number = col("number")
    n_books = col("n_books")
    volumes = (
        read_feed(spark, data_dir, "books")
        .select("series_name", "primary_isbn", parse_int("volume").alias("volume"))
        .filter(all_nonblank("series_name", "primary_isbn") & (volume >= 1))
        .distinct()
    )
    # The first gap is at 1 or right after some volume, so no series has to be sorted or enumerated.
    candidates = array_distinct(array(lit(1), volume, try_add(volume, lit(1))))
    volume_counts = (
        volumes.withColumn("number", explode(candidates))
        .groupBy("series_name", "number")
        .agg(count_if(number == volume).alias("n_books"))
    )
    series = volume_counts.groupBy("series_name").agg(
        count_if(n_books > 0).alias("n_volumes"),
        F.max(when(n_books > 0, number)).alias("last_volume"),
        F.min(when(n_books == 0, number)).alias("first_free"),
        count_if(n_books > 1).alias("n_shared"),
    )
    n_missing = col("last_volume") - col("n_volumes")
    return series.select(
        "series_name",
        "n_volumes",
        "last_volume",
        n_missing.alias("n_missing"),
        when(n_missing > 0, col("first_free")).alias("first_missing"),
        "n_shared",
    )
