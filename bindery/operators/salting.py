"""Salted left joins for key skew on the right side.

Adaptive query execution handles skew only on the left side of a left join. One book with a third
of all ASINs, or one title shared by a third of all books, would be sorted and joined in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
)

from bindery.operators.joins import JoinKeys, as_list, left_lookup
from bindery.operators.partitioning import is_small
from bindery.scratch import materialize

_SALT_BUCKETS_PER_CORE = 4


def salted_lookup(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    *,
    where: Column | None = None,
    min_part_rows: int = 5_000,
) -> DataFrame:
    """Return the same rows as ``left_lookup``, salting the hot keys of ``right`` across tasks.

    Unless it is small, ``right`` is materialized and its keys are counted. Hot keys are split into
    salt buckets, and matching left rows are replicated to every bucket. Each bucket has about
    ``min_part_rows`` rows or more, so the replication is small relative to the output.
    """
    if is_small(right):
        return left_lookup(left, right, on, where=where)
    right = materialize(right, "lookup")
    hot_keys = materialize(
        _compute_hot_key_salt_counts(right, on, min_part_rows), "hot-keys"
    )
    if hot_keys.isEmpty():
        return left_lookup(left, right, on, where=where)

    salt = pmod(F.hash(*right.columns), col("_parts"))
    salted = left_lookup(right, hot_keys, on).withColumns(
        {"_part": salt, "_matched": lit(True)}
    )
    all_salts = explode_outer(sequence(lit(0), col("_parts") - 1))
    replicated = left_lookup(left, hot_keys, on, where=where).withColumn(
        "_part", all_salts
    )
    joined = left_lookup(
        replicated, salted.drop("_parts"), [*as_list(on), "_part"], where=where
    )
    # A hot key always has matches, so an empty salt bucket must not add an unmatched row.
    return joined.filter(col("_matched") | isnull("_part")).drop(
        "_part", "_parts", "_matched"
    )


def _compute_hot_key_salt_counts(
    df: DataFrame, on: JoinKeys, min_part_rows: int
) -> DataFrame:
    """Return the keys that need salting, with their salt bucket count as ``_parts``."""
    max_buckets = (
        df.sparkSession.sparkContext.defaultParallelism * _SALT_BUCKETS_PER_CORE
    )
    n_buckets = least(floor(count("*") / min_part_rows), lit(max_buckets)).cast("int")
    return df.groupBy(*as_list(on)).agg(n_buckets.alias("_parts")).filter("_parts > 1")
