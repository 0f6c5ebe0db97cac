"""Operators that explode arrays and delimited strings into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_set,
    explode,
    explode_outer,
    inline_outer,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    split,
)

from bindery.functions import ColumnOrName
from bindery.operators.salting import salted_lookup


def explode_delimited(
    df: DataFrame, column: ColumnOrName, output_column: str, separator: str = ","
) -> DataFrame:
    """Explode a delimited string into one row per item, adding ``position`` and ``output_column``.

    Items are not trimmed. A null string produces one row with a null item.
    """
    items = coalesce(split(column, separator), array(lit(None)))
    return df.select("*", posexplode(items).alias("position", output_column))


def explode_records(
    df: DataFrame, records: ColumnOrName, *keep_columns: ColumnOrName
) -> DataFrame:
    """Explode a struct array into rows of ``keep_columns``, ``position`` and the struct fields."""
    # For an inner explode Spark adds a filter on the array's size, which would evaluate it twice.
    exploded = df.select(
        *keep_columns, posexplode_outer(records).alias("position", "_record")
    )
    return (
        exploded.filter(isnotnull("position")).select("*", "_record.*").drop("_record")
    )


def grouped_cross_explode(
    df: DataFrame, keys: Sequence[str], arrays: Sequence[str], *aggs: Column
) -> DataFrame:
    """Merge each of the ``arrays`` columns per key and return the cross product of their items.

    An array with no items in the whole group contributes one null. Items are deduplicated before
    the shuffle, so a group's size depends on item cardinality rather than row count. For
    high-cardinality arrays, use ``joined_cross_explode``.
    """
    items = df.select(
        *(name for name in df.columns if name not in arrays),
        inline_outer(
            arrays_zip(*(coalesce(name, array()).alias(name) for name in arrays))
        ),
    )
    result = items.groupBy(*keys).agg(
        *(collect_set(name).alias(name) for name in arrays), *aggs
    )
    for name in arrays:
        result = result.withColumn(name, explode_outer(name))
    return result


def joined_cross_explode(
    df: DataFrame, keys: Sequence[str], arrays: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute ``grouped_cross_explode`` with joins, which shuffle more but collect no groups."""
    result = df.groupBy(*keys).agg(*aggs) if aggs else df.select(*keys).distinct()
    for name in arrays:
        items = df.select(*keys, explode(name).alias(name)).dropna(subset=name)
        result = salted_lookup(result, items.distinct(), keys)
    return result
