"""Change detection between consecutive full snapshots of a dataset."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    equal_null,
    explode,
    get,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from bindery.functions import ColumnOrName, as_column
from bindery.operators.periods import date_array


def date_to_snapshot_index(snapshot_date: ColumnOrName, dates: list[date]) -> Column:
    """Return the zero-based index of ``snapshot_date`` in ``dates``."""
    return (array_position(date_array(dates), as_column(snapshot_date)) - 1).cast("int")


def snapshot_index_to_date(index: Column, dates: list[date]) -> Column:
    """Return the snapshot date at ``index``, or null if it is out of bounds."""
    return get(date_array(dates), index)


def diff_snapshots(
    df: DataFrame,
    key: str,
    value_columns: Sequence[str],
    *,
    date_column: str,
    dates: list[date],
    order_by: str,
) -> DataFrame:
    """Return one row per snapshot and key that changed since the previous snapshot.

    ``dates`` lists all snapshots in order, and the first is compared with an empty snapshot. A
    key's values in a snapshot come from its first row by ``order_by``. The result has the date, the
    key, ``previous_date`` and the structs ``before`` and ``after``, null where the key is absent.

    Each row is emitted for both its own snapshot and the next, so a single aggregation
    deduplicates keys and aligns the before and after values.
    """
    exploded = df.select(
        key,
        order_by,
        struct(*value_columns).alias("values"),
        date_to_snapshot_index(date_column, dates).alias("number"),
        explode(lit([0, 1])).alias("ahead"),
    ).withColumn("number", col("number") + col("ahead"))

    def get_first_values(offset: int) -> Column:
        return min_by("values", when(col("ahead") == offset, col(order_by)))

    return (
        exploded.filter(col("number") < len(dates))
        .groupBy(key, "number")
        .agg(get_first_values(1).alias("before"), get_first_values(0).alias("after"))
        .filter(~equal_null("before", "after"))
        .select(
            snapshot_index_to_date(col("number"), dates).alias(date_column),
            key,
            snapshot_index_to_date(col("number") - 1, dates).alias("previous_date"),
            "before",
            "after",
        )
    )


def classify_change(inserted: str, deleted: str, updated: str) -> Column:
    """Return the given insert, delete or update label for each row of ``diff_snapshots``."""
    return (
        when(isnull("before"), inserted)
        .when(isnull("after"), deleted)
        .otherwise(updated)
    )
