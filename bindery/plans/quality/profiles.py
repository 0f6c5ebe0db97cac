"""Profile and validate the feeds before they are loaded."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, isnotnull, lit, when
from pyspark.sql.types import StringType

from bindery.functions.isbn import clean_isbn, has_isbn_format, is_valid_isbn
from bindery.functions.missing import SENTINELS, all_nonblank
from bindery.sources.feeds import read_feed

PROFILED_FEEDS = (
    "books",
    "pricing",
    "kep_titles",
    "retail_catalog",
    "promo_rows",
    "traffic_rows",
    "deal_rows",
    "subscriber_rows",
)

ISBN_COLUMNS = {
    "books": ["primary_isbn"],
    "newsletter_books": ["primary_isbn"],
    "pricing": ["isbn13", "primary_isbn13"],
    "kep_titles": ["isbn13"],
    "retail_catalog": ["reference_id"],
    "promo_rows": ["primary_isbn"],
}

_PROFILE_STATS_SQL = """struct(
    count_if(`{name}` IS NULL) AS n_null,
    count_if(`{name}` = '') AS n_empty,
    count_if(`{name}` IN {sentinels}) AS n_sentinel,
    max(length(`{name}`)) AS max_length
) AS `{name}`"""

# Wider aggregations exceed codegen limits and run three times slower. Each column is read once.
_COLUMNS_PER_SCAN = 8


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Compute the table's shape and each string column's missing value counts and max length."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    shape_exprs = ["count(*) AS n_rows", f"{len(df.columns)} AS n_columns"]
    batch_profiles = [
        df.selectExpr(
            *shape_exprs,
            *(
                _PROFILE_STATS_SQL.format(name=name, sentinels=SENTINELS)
                for name in batch
            ),
        )
        .unpivot(["n_rows", "n_columns"], None, "column_name", "figures")
        .select("column_name", "n_rows", "n_columns", "figures.*")
        for batch in batched(string_columns, _COLUMNS_PER_SCAN)
    ]
    return reduce(DataFrame.union, batch_profiles)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null, empty and sentinel counts for each string column of the main feeds."""
    profiles = [
        profile_string_columns(read_feed(spark, data_dir, feed)).select(
            lit(feed).alias("table_name"), "*"
        )
        for feed in PROFILED_FEEDS
    ]
    return reduce(DataFrame.union, profiles)


def isbn_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid ISBNs that cause lookup misses, with the error type and a fix if unambiguous."""
    isbn_dfs = [
        read_feed(spark, data_dir, feed)
        .unpivot([], columns, "column", "raw_value")
        .select(concat(lit(f"{feed}."), "column").alias("source"), "raw_value")
        for feed, columns in ISBN_COLUMNS.items()
    ]
    error_type = (
        when(isnotnull("repaired"), "formatting")
        .when(has_isbn_format("cleaned"), "check_digit")
        .otherwise("malformed")
    )
    return (
        reduce(DataFrame.union, isbn_dfs)
        .filter(all_nonblank("raw_value") & ~is_valid_isbn("raw_value"))
        .groupBy("source", "raw_value")
        .agg(count("*").alias("n_rows"))
        .withColumn("cleaned", clean_isbn("raw_value"))
        .withColumn("repaired", when(is_valid_isbn("cleaned"), col("cleaned")))
        .select(
            "source", "raw_value", error_type.alias("problem"), "repaired", "n_rows"
        )
    )
