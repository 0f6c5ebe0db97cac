"""Idempotent table load strategies that are safe to retry after a failure."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bindery.operators.joins import JoinKeys, anti_join, as_list
from bindery.sinks.tables import Table


def staged_swap(df: DataFrame, target: Table, schema: StructType | None = None) -> None:
    """Load a staging table with the same definition as ``target``, then swap it in.

    ``schema`` is used only if the target does not exist. ``df`` may read from the target. The old
    table is kept until the new one is complete; the target is unavailable only between two renames.
    """

    def create_staging(staging: Table) -> None:
        if target.exists():
            staging.create_like(target)
        else:
            staging.create(schema or df.schema)

    _stage_and_swap(df, target, create_staging)


def replace_table_and_schema(
    df: DataFrame, target: Table, schema: StructType | None = None
) -> None:
    """Like ``staged_swap``, but ``schema`` also replaces the old table's definition."""
    _stage_and_swap(df, target, lambda staging: staging.create(schema or df.schema))


def truncate_and_load(
    df: DataFrame, target: Table, schema: StructType | None = None
) -> None:
    """Truncate and reload ``target`` in place, preserving its definition and grants.

    The table is truncated before ``df`` is evaluated, so pass materialized data such as a staged
    copy. A load that fails midway must be rerun.
    """
    ensure_table(target, schema or df.schema)
    target.overwrite(df)


def upsert_rows(
    df: DataFrame, target: Table, keys: JoinKeys, touched: DataFrame | None = None
) -> None:
    """Idempotently upsert ``df`` into ``target``, replacing all rows for the affected keys.

    Affected keys come from ``touched``, which defaults to ``df``; those with no rows in ``df`` are
    deleted. Parquet does not support in-place updates, so the table is rewritten and swapped in.
    """
    recover_interrupted_swap(target)
    if target.exists():
        existing_rows = target.read(split_by=as_list(keys)[-1])
        df = anti_join(
            existing_rows, df if touched is None else touched, keys
        ).unionByName(df)
    staged_swap(df, target)


def append_new_rows(df: DataFrame, target: Table, keys: JoinKeys) -> None:
    """Append rows whose keys are not already in ``target``. Skip the write if there are none."""
    if target.exists():
        df = anti_join(df, target.read(split_by=as_list(keys)[-1]), keys)
        if df.isEmpty():
            return
    target.create(df.schema)
    target.append(df)


def quarantine(rejected_rows: DataFrame, target: Table) -> None:
    """Replace ``<target>_rejects`` with the rows rejected while loading ``target``."""
    replace_table_and_schema(rejected_rows, target.companion("rejects"))


def ensure_table(target: Table, schema: StructType) -> None:
    """Ensure ``target`` exists by recovering it from an interrupted swap or creating it empty."""
    recover_interrupted_swap(target)
    target.create(schema)


def recover_interrupted_swap(target: Table) -> None:
    """Restore the backup table if a swap was interrupted between its two renames."""
    backup = target.companion("retired")
    if not target.exists() and backup.exists():
        backup.rename(target)


def _stage_and_swap(
    df: DataFrame, target: Table, create_staging: Callable[[Table], None]
) -> None:
    staging = target.companion("staging")
    backup = target.companion("retired")
    recover_interrupted_swap(target)
    staging.drop()
    backup.drop()
    create_staging(staging)
    staging.overwrite(df)
    try:
        if target.exists():
            target.rename(backup)
        staging.rename(target)
    finally:
        recover_interrupted_swap(target)
    backup.drop()
