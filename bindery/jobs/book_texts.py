"""Publish long book text fields losslessly through a staged CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bindery.operators.partitioning import repartition_for_parallelism
from bindery.schemas import LONG, STRING, build_schema
from bindery.sinks.csv_files import Load, publish_many, write_csv
from bindery.sinks.tables import Table, Warehouse
from bindery.sources.feeds import read_feed

BOOK_TEXTS_SCHEMA = build_schema(
    doc_id=LONG,
    primary_isbn=STRING,
    title=STRING,
    description=STRING,
    reviewquote=STRING,
)


def publish_book_texts(
    books_df: DataFrame, staging_dir: str, nulls_target: Table, blanks_target: Table
) -> None:
    """Stage the texts as CSV, then load one table by position and the other by column list."""
    write_csv(
        repartition_for_parallelism(books_df).select(*BOOK_TEXTS_SCHEMA.names),
        staging_dir,
    )
    loads = [
        Load(nulls_target),
        Load(blanks_target, BOOK_TEXTS_SCHEMA.names, empty_as_null=False),
    ]
    publish_many(staging_dir, BOOK_TEXTS_SCHEMA, loads)


def staged_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both targets and return their union. One stores empty fields as null, the other as ''."""
    warehouse = Warehouse.scratch(spark)
    targets = {name: warehouse.table(name) for name in ("empty_as_null", "keep_empty")}
    books_df = read_feed(spark, data_dir, "books")
    publish_book_texts(books_df, warehouse.folder("book_texts"), *targets.values())
    with_nulls_df, with_blanks_df = (
        table.read().select(lit(name).alias("target"), "*")
        for name, table in targets.items()
    )
    return with_nulls_df.union(with_blanks_df)
