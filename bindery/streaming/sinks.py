"""Idempotent streaming sinks: replaying a micro-batch leaves the output unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from bindery.operators.joins import JoinKeys, anti_join, as_list
from bindery.operators.partitioning import cached
from bindery.schemas import LONG
from bindery.scratch import materialize, passing_scratch
from bindery.sinks.publish import ensure_table, staged_swap
from bindery.sinks.tables import CatalogTable
from bindery.sources.files import find_empty_stream_files

BATCH_ID_COLUMN = "batch_id"

# Pending rows are merged once they exceed this fraction of the merged table's row count.
_MAX_PENDING_RATIO = 0.1


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Cache each micro-batch and pass it to ``batch_handler``.

    ``every`` is a trigger interval such as '1 minute'.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), passing_scratch(stream.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_cached_batch).trigger(**trigger).start()


def start_file_foreach_batch(
    files: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    processed_table: CatalogTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start_foreach_batch``, but include the source directory's empty files, which Spark skips.

    ``batch_handler`` must record these files in the batch table ``processed_table`` so that each
    is processed only once.
    """

    def process_with_empty_files(batch_df: DataFrame, batch_id: int) -> None:
        if (empty_files := find_empty_stream_files(files)) is not None:
            processed_files = processed_table.read().filter(
                col(BATCH_ID_COLUMN) < batch_id
            )
            new_files = anti_join(empty_files, processed_files, "file_id").select(
                *batch_df.columns
            )
            batch_df = batch_df.union(materialize(new_files, "empty-files"))
        batch_handler(batch_df, batch_id)

    return start_foreach_batch(files, process_with_empty_files, checkpoint, every)


def start_upserts(
    agg_df: DataFrame,
    target: CatalogTable,
    keys: JoinKeys,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation so that ``target`` is up to date after every micro-batch.

    The state store emits full running totals rather than deltas, so the merge is idempotent.

    A merge rewrites the whole table, which is too expensive for every batch of a long-running
    stream. Small batches are buffered in ``<target>_pending`` until there are enough rows to
    justify rewriting ``<target>_merged``. ``target`` is a view that combines both tables.
    """
    merged = target.companion("merged")
    pending = target.companion("pending")
    ensure_table(merged, agg_df.schema)
    create_batch_table(pending, agg_df.schema)
    view_sql = _build_latest_rows_sql(merged, pending, agg_df.columns, as_list(keys))
    target.spark.sql(f"CREATE OR REPLACE VIEW {target.name} AS {view_sql}")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, pending, batch_id)
        if pending.count() > _MAX_PENDING_RATIO * merged.count() or not every:
            staged_swap(target.read(), merged)
            # Drop the oldest partitions first so that the view never returns a stale row.
            for (pending_id,) in sorted(
                pending.read().select(BATCH_ID_COLUMN).distinct().collect()
            ):
                pending.drop_partition(BATCH_ID_COLUMN, pending_id)

    return start_foreach_batch(agg_df, upsert_batch, checkpoint, every)


def create_batch_table(
    table: CatalogTable, schema: StructType, partition_by: Sequence[str] = ()
) -> None:
    """Create a table partitioned by ``partition_by`` and batch ID, for use with ``append_batch``."""
    table.create(
        StructType([*schema, StructField(BATCH_ID_COLUMN, LONG)]),
        [*partition_by, BATCH_ID_COLUMN],
    )


def append_batch(batch_df: DataFrame, table: CatalogTable, batch_id: int) -> None:
    """Write a batch to its own partitions, so a replay overwrites it instead of adding duplicates."""
    table.overwrite_partitions(batch_df.withColumn(BATCH_ID_COLUMN, lit(batch_id)))


def _build_latest_rows_sql(
    merged: CatalogTable,
    pending: CatalogTable,
    columns: Sequence[str],
    keys: Sequence[str],
) -> str:
    join_condition = " AND ".join(f"merged.{key} <=> pending.{key}" for key in keys)
    return f"""
        SELECT merged.* FROM {merged.name} merged ANTI JOIN {pending.name} pending ON {join_condition}
        UNION ALL
        SELECT newest.* FROM (
            SELECT max_by(struct({", ".join(columns)}), {BATCH_ID_COLUMN}) AS newest
            FROM {pending.name} GROUP BY {", ".join(keys)}
        )"""
