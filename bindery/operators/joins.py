"""Null-safe equi-joins on shared column names.

All joins compare keys with ``<=>``. Besides matching nulls, this gives an aggregated right side its
own shuffle; adaptive query execution (AQE) can split a skewed key only when both sides have one.
No join forces a broadcast: Spark chooses one when statistics show that a side is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
)

JoinKeys = str | Sequence[str]


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    *,
    null_safe: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """Left-join to every matching right row, keeping unmatched rows with nulls.

    With ``null_safe=False``, null keys never match. If ``where`` is given, only left rows that
    satisfy it can match.
    """
    return _join(left, right, on, "left", null_safe, where)


def inner_lookup(
    left: DataFrame, right: DataFrame, on: JoinKeys, *, null_safe: bool = True
) -> DataFrame:
    """Inner-join to every matching right row, dropping unmatched rows."""
    if not null_safe:
        left = _with_keys(left, on)
    return _join(left, right, on, "inner", null_safe)


def semi_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the left rows whose key exists on the right, without duplicating them."""
    return _join(left, right.select(*as_list(on)).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the left rows whose key does not exist on the right."""
    return _join(left, right.select(*as_list(on)).distinct(), on, "left_anti")


def full_outer_merge(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform a full outer join and coalesce the key columns from both sides."""
    return _join(left, right, on, "full")


def build_dense_grid(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Cross-join ``df`` with ``labels`` to build a dense report grid, including empty cells.

    Rows are hashed into blocks and the labels are replicated once per block, so neither side has
    to fit into one task.
    """
    n_blocks = df.sparkSession.sparkContext.defaultParallelism
    bucketed = df.withColumn("_block", pmod(F.hash(*df.columns), lit(n_blocks)))
    replicated = labels.withColumn(
        "_block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    return bucketed.join(replicated.hint("merge"), "_block").drop("_block")


def as_list(keys: JoinKeys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def _with_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    for key in as_list(on):
        df = df.filter(isnotnull(key))
    return df


def _join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str,
    null_safe: bool = True,
    where: Column | None = None,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in as_list(on)}
    if not null_safe:
        right = _with_keys(right, on)
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    if where is not None:
        # A plain predicate would be evaluated for every key match, even for rows that fail it.
        # Comparing it with an always-true right-side expression makes it part of the join key.
        right_key = col(next(iter(aliases.values())))
        conditions.append(where.eqNullSafe(right_key.isNull() | right_key.isNotNull()))
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
