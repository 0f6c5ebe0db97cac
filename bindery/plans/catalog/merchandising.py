"""Merchandising reports on the catalog: retailer link coverage and subject co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from bindery.functions.missing import all_nonblank
from bindery.operators.joins import build_dense_grid, left_lookup
from bindery.operators.pairs import count_cooccurrences
from bindery.plans.catalog.books import LINK_COLUMNS, explode_subjects
from bindery.plans.catalog.links_feed import get_feed_links
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader, read_feed


def get_book_subjects(books: DataFrame) -> DataFrame:
    """Return one row per book and distinct ``bisac``, with the book's ``n_subjects``."""
    book_key = "primary_isbn13"
    subjects = (
        explode_subjects(books)
        .filter(all_nonblank(book_key, "bisac"))
        .select(book_key, "bisac")
        .distinct()
    )
    return left_lookup(
        subjects,
        subjects.groupBy(book_key).agg(count("*").alias("n_subjects")),
        book_key,
    )


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each publisher's books with a link at each retailer, including zeros."""
    links = get_feed_links(make_feed_reader(spark, data_dir), "publisher").filter(
        all_nonblank("primary_isbn13")
    )
    # Also count every book under a null retailer to get the total per publisher.
    retailers = array(lit(None), when(all_nonblank(*LINK_COLUMNS), col("retailer")))
    counts = materialize(
        links.withColumn("retailer", explode(retailers))
        .groupBy("publisher", "retailer")
        .agg(count_distinct("primary_isbn13").alias("n_linked")),
        "link-counts",
    )
    publisher_totals = counts.filter(isnull("retailer")).selectExpr(
        "publisher", "n_linked AS n_books"
    )
    retailer_counts = counts.filter(isnotnull("retailer"))
    grid = build_dense_grid(
        publisher_totals, retailer_counts.select("retailer").distinct()
    )
    return (
        left_lookup(grid, retailer_counts, ["publisher", "retailer"])
        .fillna(0, "n_linked")
        .select("publisher", "retailer", "n_books", "n_linked")
        .withColumn("coverage", col("n_linked") / col("n_books"))
    )


def subject_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of subjects that share a book."""
    subjects = materialize(
        get_book_subjects(read_feed(spark, data_dir, "books")), "book-subjects"
    )
    subject_counts = subjects.groupBy("bisac").count()
    n_books = subjects.agg(count_distinct("primary_isbn13")).scalar()
    return (
        count_cooccurrences(subjects, "primary_isbn13", "bisac", "n_subjects")
        .toDF("bisac_a", "bisac_b", "n_both")
        .join(subject_counts.toDF("bisac_a", "n_a"), "bisac_a")
        .join(subject_counts.toDF("bisac_b", "n_b"), "bisac_b")
        .select("bisac_a", "bisac_b", "n_both", "n_a", "n_b")
        .withColumn("lift", col("n_both") / col("n_a") * n_books / col("n_b"))
    )
