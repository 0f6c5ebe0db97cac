"""Reconciliation of identifiers and values across conflicting sources."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from bindery.concurrency import run_concurrently
from bindery.operators.dedupe import dedupe_keep_first
from bindery.operators.joins import JoinKeys, as_list, inner_lookup, semi_join
from bindery.operators.salting import salted_lookup
from bindery.scratch import materialize


@dataclass(frozen=True)
class MatchTier:
    """A matching step: the join key ``on`` and a lookup table that may contain duplicates."""

    on: str
    lookup: DataFrame


def map_to_canonical(ids: DataFrame, crosswalk: DataFrame, on: str) -> DataFrame:
    """Replace the column ``on`` with the crosswalk's other columns.

    Rows with nulls or no mapping are dropped. Both sides are deduplicated before the join to avoid
    fan-out. Different keys may still produce identical rows.
    """
    return ids.dropna().distinct().join(crosswalk.dropna().distinct(), on).drop(on)


def override_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    column: str,
    where: Column | None = None,
) -> DataFrame:
    """Override ``column`` from the lookup, one row per match, defaulting to the original value."""
    overrides = lookup.select(*as_list(on), col(column).alias("_found"))
    joined = salted_lookup(df, overrides, on, where=where)
    return joined.withColumn(column, coalesce("_found", column)).drop("_found")


def expand_aliases(
    df: DataFrame, aliases: DataFrame, on: JoinKeys, column: str
) -> DataFrame:
    """Return one row per alias, with ``column`` set to it. Rows without an alias are dropped."""
    alias_lookup = aliases.select(*as_list(on), column)
    return inner_lookup(df.drop(column), alias_lookup, on).select(*df.columns)


def replace_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    columns: Sequence[str],
    where: Column,
) -> DataFrame:
    """Replace ``columns`` in rows satisfying ``where`` with each match's values, or nulls if none.

    All other rows pass through unchanged, in the same pass.
    """
    keys = as_list(on)
    deduped = lookup.select(*keys, *columns).distinct()
    replacements = deduped.select(*keys, struct(*columns).alias("_new"))
    joined = salted_lookup(df, replacements, on, where=where)
    updates = {
        name: when(where, col(f"_new.{name}")).otherwise(col(name)) for name in columns
    }
    return joined.withColumns(updates).drop("_new")


def backfill_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    columns: Sequence[str],
    blank_column: str,
) -> DataFrame:
    """Replace ``columns`` only in rows whose ``blank_column`` is exactly ''; null is not blank."""
    return replace_from_lookup(df, lookup, on, columns, col(blank_column) == "")


def resolve_with_fallback_lookups(
    df: DataFrame,
    tiers: Sequence[MatchTier],
    target: str,
    dedupe_keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Fill ``target`` from successive lookups, applying each only to the rows still unresolved.

    Each value that a tier matches produces a row. Between tiers, rows are deduplicated on
    ``dedupe_keys`` and ``target`` (including null), keeping the first by ``order_by``. The added
    column ``tier`` is the index of the tier that resolved the row, or null.

    Each lookup is first filtered to the keys present in ``df``, and resolved rows skip the later
    joins.
    """

    def prune_lookup(tier: MatchTier) -> DataFrame:
        return semi_join(tier.lookup.select(tier.on, target), df, tier.on).distinct()

    def join_tier(unresolved: DataFrame, index: int, lookup: DataFrame) -> DataFrame:
        joined = salted_lookup(unresolved.drop(target), lookup, tiers[index].on)
        return joined.withColumn("tier", when(isnotnull(target), index))

    def dedupe_tier(rows: DataFrame, index: int) -> DataFrame:
        is_last = index == len(tiers) - 1
        return (
            rows
            if is_last
            else dedupe_keep_first(rows, [*dedupe_keys, target], order_by)
        )

    rows, *lookups = run_concurrently(
        df.sparkSession,
        lambda: materialize(
            dedupe_tier(join_tier(df, 0, prune_lookup(tiers[0])), 0), "first-tier"
        ),
        *(
            partial(materialize, prune_lookup(tier), f"by-{tier.on}")
            for tier in tiers[1:]
        ),
    )
    for index, lookup in enumerate(lookups, 1):
        joined = join_tier(rows.filter(isnull(target)), index, lookup)
        rows = dedupe_tier(rows.filter(isnotnull(target)).unionByName(joined), index)
    return rows
