"""Readable URL slugs for titles in any script."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    regexp_substr,
    when,
)

from bindery.functions.slugs import slugify
from bindery.operators.joins import left_lookup
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.transliteration import romanize
from bindery.scratch import materialize
from bindery.sources.feeds import read_feed

# Fallback slug for titles with no letters or digits.
DEFAULT_SLUG = "book"


def build_url_names(books: DataFrame) -> DataFrame:
    """Build each document's ``slug`` from its romanized title, plus a ``url_name`` unique per book.

    When different books share a slug, the ISBN is appended, or the document ID if the ISBN is not
    numeric. The separator is a double hyphen, which no slug contains, so the suffix cannot cause a
    new collision.

    Titles with Han characters are flagged ``needs_review``: they are romanized as Mandarin, which
    is wrong for Japanese titles, and the characters alone do not identify the language.
    """
    titles = romanize(
        repartition_for_parallelism(books).select("doc_id", "primary_isbn", "title"),
        "title",
        "latin",
    )
    isbn = regexp_substr("primary_isbn", lit(r"\A\d+\z"))
    slugs = titles.select(
        "doc_id",
        "title",
        regexp_replace(slugify("latin"), r"\A\z", DEFAULT_SLUG).alias("slug"),
        coalesce(isbn, concat(lit("d"), "doc_id")).alias("book"),
    )
    slugs = materialize(slugs, "slugs")
    slug_usage = slugs.groupBy("slug").agg(
        (F.min("book") != F.max("book")).alias("shared")
    )
    url_name = concat_ws("--", "slug", when(col("shared"), col("book"))).alias(
        "url_name"
    )
    flagged = left_lookup(slugs, slug_usage.filter("shared"), "slug")
    needs_review = (
        col("title").rlike(r"\p{IsHan}").eqNullSafe(True).alias("needs_review")
    )
    return flagged.select("doc_id", "title", "slug", url_name, needs_review)


def book_slugs_any_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build readable ASCII URL slugs for all titles, including Cyrillic and Japanese ones."""
    return build_url_names(read_feed(spark, data_dir, "books"))
