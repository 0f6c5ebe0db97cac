"""The links feed: one row for each book, ASIN and retailer link.

The publisher's own books appear under each ASIN that the retailer lists for them (active), falling
back to the document's ASIN if there is none, and under each retired ASIN (inactive). Their blank
links are backfilled from the newsletter. Partner books keep their ASIN and take all their links
from the newsletter.

Book descriptions are long and repeat in every row, so joins and deduplication run on narrow rows
and the attributes are joined last. Plans that need only the feed's ASINs or only its links compute
them separately, which avoids building every ASIN and link combination.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from bindery.functions.flags import bool_flag
from bindery.functions.missing import null_to_blank
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.reconcile import backfill_from_lookup, override_from_lookup
from bindery.operators.salting import salted_lookup
from bindery.plans.catalog.books import (
    ATTRIBUTE_COLUMNS,
    LINK_COLUMNS,
    explode_links,
    with_attributes,
    with_linkless_flag,
    with_links,
)
from bindery.plans.catalog.identifiers import resolve_canonical_asins
from bindery.plans.catalog.newsletters import newsletter_link_rows
from bindery.schemas import INT, LONG, STRING, build_schema
from bindery.scratch import materialize
from bindery.sources.feeds import FeedReader

_BOOK_KEY = "primary_isbn13"
_OUTPUT_COLUMNS = (
    *ATTRIBUTE_COLUMNS[:-2],
    *LINK_COLUMNS,
    "asin_active",
    *ATTRIBUTE_COLUMNS[-2:],
)
_NUMERIC_COLUMN_TYPES = {
    "apple_ean": LONG,
    "page_count": LONG,
    "volume": LONG,
    "asin_active": INT,
}

LINKS_FEED_SCHEMA = build_schema(
    **{name: _NUMERIC_COLUMN_TYPES.get(name, STRING) for name in _OUTPUT_COLUMNS}
)


def prepare_feed_documents(books: DataFrame) -> DataFrame:
    """Return each document's published attributes, their SHA-256 ``digest``, and its links."""
    digest_columns = [name for name in ATTRIBUTE_COLUMNS if name != "asin"]
    digest = unhex(sha2(to_json(struct(*digest_columns)), 256)).alias("digest")
    documents = with_attributes(
        with_links(_with_book_key(repartition_for_parallelism(books)))
    )
    normalized = documents.withColumn("description", null_to_blank("description"))
    return normalized.select("doc_id", *ATTRIBUTE_COLUMNS, digest, "partner", "links")


def build_feed_entries(documents: DataFrame, feeds: FeedReader) -> DataFrame:
    """Build the feed's distinct narrow rows: ASIN, link, and a ``doc_id`` to join attributes on.

    ``documents`` is the output of ``prepare_feed_documents``. ``feeds`` supplies the newsletter
    and the three lookup tables.
    """
    entries = _deduplicate_across_documents(
        _extract_document_links(documents, "doc_id", "digest", "asin")
    )
    entries = _assign_asins(_backfill_links(entries, feeds), feeds)
    return _deduplicate_across_documents(entries.drop(_BOOK_KEY, "partner")).drop(
        "digest"
    )


def join_document_attributes(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Join feed entries to their documents to produce the 28 columns of ``LINKS_FEED_SCHEMA``."""
    attributes = documents.drop("asin").withColumn(
        "award_winner", bool_flag("award_winner")
    )
    return entries.join(attributes, "doc_id").select(*LINKS_FEED_SCHEMA.names)


def build_links_feed(books: DataFrame, feeds: FeedReader) -> DataFrame:
    """Build the feed for ``books``, materializing their attributes to avoid recomputing them."""
    documents = materialize(prepare_feed_documents(books), "feed-documents")
    return join_document_attributes(build_feed_entries(documents, feeds), documents)


def get_feed_links(feeds: FeedReader, *fields: str) -> DataFrame:
    """Return the feed's books and links with the given document ``fields``. May have duplicates."""
    links = _extract_document_links(
        with_links(_with_book_key(repartition_for_parallelism(feeds("books")))), *fields
    )
    return _backfill_links(links.distinct(), feeds).drop("partner")


def get_feed_asins(feeds: FeedReader) -> DataFrame:
    """Return the feed's ``(primary_isbn13, asin, asin_active)`` rows. May have duplicates.

    One join serves two lookups. Rows with ``fetch`` set retrieve the crosswalk ASINs once per book,
    regardless of its number of documents. The other rows only check whether an active ASIN exists,
    since it would override the document's own ASIN.
    """
    is_fetch = col("fetch")
    is_partner = col("partner")
    fetch_flags = explode(lit([True, False]))
    probe_rows = (
        with_linkless_flag(_with_book_key(feeds("books")))
        .filter("not linkless")
        .withColumn("fetch", fetch_flags)
        .select(
            _BOOK_KEY, "fetch", "partner", when(~is_fetch, col("asin")).alias("own")
        )
    )
    asin_lookup = (
        _build_asin_crosswalk(feeds)
        .withColumn("fetch", fetch_flags)
        .filter(is_fetch | (col("asin_active") == 1))
        .select(
            _BOOK_KEY,
            "fetch",
            when(is_fetch, col("asin")).alias("found"),
            "asin_active",
        )
    )
    return (
        salted_lookup(
            probe_rows.distinct(),
            asin_lookup.distinct(),
            [_BOOK_KEY, "fetch"],
            where=~is_partner,
        )
        .filter(is_fetch == isnotnull("asin_active"))
        .select(_BOOK_KEY, coalesce("found", "own").alias("asin"), "asin_active")
        .fillna(1, "asin_active")
    )


def _with_book_key(books: DataFrame) -> DataFrame:
    is_partner = isnotnull("partner_title")
    return books.withColumns({_BOOK_KEY: col("primary_isbn"), "partner": is_partner})


def _build_asin_crosswalk(feeds: FeedReader) -> DataFrame:
    is_active = col("source") == "catalog"
    return resolve_canonical_asins(feeds).withColumn(
        "asin_active", is_active.cast("int")
    )


def _deduplicate_across_documents(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``doc_id``, keeping the smallest."""
    return df.groupBy(*df.drop("doc_id").columns).agg(F.min("doc_id").alias("doc_id"))


def _extract_document_links(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the links, blanking those the newsletter will replace so they can be deduplicated."""
    needs_backfill = col("partner") | (col("product_uri") == "")
    links = explode_links(documents, _BOOK_KEY, "partner", *extra_columns).drop(
        "position"
    )
    return links.withColumns(
        {name: when(needs_backfill, "").otherwise(col(name)) for name in LINK_COLUMNS}
    )


def _backfill_links(df: DataFrame, feeds: FeedReader) -> DataFrame:
    """Backfill blank links from the newsletter. Partner books match only its non-blank links."""
    partner_flags = when(col("product_uri") == "", lit([False])).otherwise(
        lit([False, True])
    )
    links = newsletter_link_rows(repartition_for_parallelism(feeds("newsletter_books")))
    link_lookup = links.withColumn("partner", explode(partner_flags))
    backfilled = backfill_from_lookup(
        df, link_lookup, [_BOOK_KEY, "partner"], LINK_COLUMNS, "product_uri"
    )
    return backfilled.fillna("", list(LINK_COLUMNS))


def _assign_asins(df: DataFrame, feeds: FeedReader) -> DataFrame:
    """Assign active and retired ASINs in a single join.

    Each non-partner row is exploded into an active and an inactive copy. Inactive copies with no
    matching ASIN are dropped.
    """
    is_partner = col("partner")
    is_active = col("asin_active") == 1
    active_flags = when(is_partner, lit([1])).otherwise(lit([1, 0]))
    exploded = df.withColumn("asin_active", explode(active_flags))
    exploded = exploded.withColumn("asin", when(is_active, col("asin")))
    keys = [_BOOK_KEY, "asin_active"]
    assigned = override_from_lookup(
        exploded,
        _build_asin_crosswalk(feeds).distinct(),
        keys,
        "asin",
        where=~is_partner,
    )
    return assigned.filter(is_active | isnotnull("asin"))
