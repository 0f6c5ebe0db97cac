"""Map editions (ISBNs) and retailer products (ASINs) to canonical books (primary ISBNs)."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
)

from bindery.functions.missing import blank_to_null, all_nonblank
from bindery.operators.filters import filter_lookup
from bindery.operators.graph import connected_components, find_roots
from bindery.operators.joins import inner_lookup
from bindery.operators.reconcile import map_to_canonical
from bindery.scratch import materialize
from bindery.sources.feeds import FeedReader, make_feed_reader, read_feed

# For each feed, the two (identifier kind, column) pairs that form an edge in the identifier graph.
_LINKED_COLUMNS = {
    "pricing": (("isbn", "isbn13"), ("isbn", "primary_isbn13")),
    "kep_titles": (("isbn", "isbn13"), ("asin", "asin_kep")),
    "retail_catalog": (("isbn", "reference_id"), ("asin", "asin")),
    "books": (("isbn", "primary_isbn"), ("asin", "asin")),
}


def get_asin_listings(feeds: FeedReader) -> DataFrame:
    """Return the retired ('kep') and active ('catalog') ASINs with their edition ISBNs.

    ``complete`` is true when both identifiers are present. An empty string counts as missing for
    retired ASINs, which come from a CSV file, but not for the catalog, which comes from a database.
    """
    has_both_ids = coalesce(all_nonblank("asin_kep", "isbn13"), lit(False))
    retired_listings = feeds("kep_titles").select(
        lit("kep"), "asin_kep", "isbn13", has_both_ids
    )
    active_listings = filter_lookup(feeds("retail_catalog"), flags=["activate"]).select(
        lit("catalog"),
        "asin",
        "reference_id",
        isnotnull("asin") & isnotnull("reference_id"),
    )
    return retired_listings.union(active_listings).toDF(
        "source", "asin", "isbn13", "complete"
    )


def resolve_canonical_asins(feeds: FeedReader) -> DataFrame:
    """Map each ASIN to the primary ISBNs of its editions with a single-hop crosswalk lookup.

    Pairs are duplicated when several editions map to the same book; most callers aggregate anyway.
    """
    listings = get_asin_listings(feeds).filter("complete").drop("complete")
    return map_to_canonical(
        listings, feeds("pricing").select("isbn13", "primary_isbn13"), "isbn13"
    )


def asin_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all retired and active ASINs to their canonical books."""
    return resolve_canonical_asins(make_feed_reader(spark, data_dir)).distinct()


def primary_isbn_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each edition's reissue chain to its root ISBN, flagging cyclic chains.

    If an edition has several primary ISBNs, the smallest is used as its parent.
    """
    pricing = filter_lookup(
        read_feed(spark, data_dir, "pricing"), ["isbn13", "primary_isbn13"]
    )
    parents = pricing.groupBy("isbn13").agg(F.min(nullif("primary_isbn13", "isbn13")))
    return find_roots(parents.toDF("node", "parent")).select(
        col("node").alias("isbn13"),
        col("root").alias("root_isbn"),
        col("hops").cast("int"),
        isnull("root").alias("cyclic"),
    )


def identifier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ISBNs and ASINs into works using connected components over the links in all feeds.

    The cluster ID is its smallest member, formatted as 'kind:identifier'.
    """
    edges = reduce(
        DataFrame.union,
        (
            read_feed(spark, data_dir, feed)
            .select(_build_node_id(*src), _build_node_id(*dst))
            .toDF("a", "b")
            for feed, (src, dst) in _LINKED_COLUMNS.items()
        ),
    )
    members = materialize(connected_components(edges), "clusters")
    is_isbn = col("node").startswith("isbn:")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count_if(is_isbn).alias("n_isbns"),
        count_if(~is_isbn).alias("n_asins"),
    )
    node_parts = split("node", ":", 2)
    return inner_lookup(members, clusters, "component").select(
        node_parts[0].alias("kind"),
        node_parts[1].alias("identifier"),
        "cluster_id",
        "n_isbns",
        "n_asins",
    )


def _build_node_id(kind: str, column: str) -> Column:
    return concat(lit(f"{kind}:"), blank_to_null(column))
