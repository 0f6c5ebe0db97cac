"""Deduplication by key with an explicit ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from bindery.operators.joins import JoinKeys, as_list


def dedupe_keep_first(
    df: DataFrame, keys: JoinKeys, order_by: JoinKeys, *aggs: Column
) -> DataFrame:
    """Keep the first row per key by ``order_by``, plus any ``aggs`` over all of the key's rows.

    Null keys form a group and nulls sort first. Uses an aggregation rather than a window, so each
    task reduces its rows for a hot key to one before the shuffle.
    """
    return _pick_per_key(df, as_list(keys), as_list(order_by), min_by, aggs)


def dedupe_keep_last(
    df: DataFrame, keys: JoinKeys, order_by: JoinKeys, *aggs: Column
) -> DataFrame:
    """Like ``dedupe_keep_first``, but keep the last row per key."""
    return _pick_per_key(df, as_list(keys), as_list(order_by), max_by, aggs)


def _pick_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], pick_func, aggs
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        pick_func(struct(*value_cols), struct(*order_by)).alias("_row"), *aggs
    )
    return deduped.select(*keys, "_row.*", *deduped.columns[len(keys) + 1 :])
