"""Match streaming deal lines to books by ISBN."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from bindery.operators.joins import inner_lookup
from bindery.operators.partitioning import cached
from bindery.plans.deals.resolution import active_editions, isbn_items
from bindery.schemas import DATE, LONG, STRING, build_schema
from bindery.scratch import materialize
from bindery.sinks.tables import CatalogTable
from bindery.streaming.sinks import (
    BATCH_ID_COLUMN,
    append_batch,
    create_batch_table,
    start_foreach_batch,
)

DEAL_MATCHES_SCHEMA = build_schema(
    row_id=LONG, isbn13=STRING, report_date=DATE, campaign_id=STRING
)


def start_deal_matching(
    lines: DataFrame,
    pricing: DataFrame,
    target: CatalogTable,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Write one row per deal line and book matched by ISBN; other lines go to ``<target>_unmatched``.

    The lookup table is a snapshot of ``pricing`` taken when the stream starts.
    """
    unmatched_table = target.companion("unmatched")
    editions = materialize(active_editions(pricing), "active-editions")
    for table in (target, unmatched_table):
        create_batch_table(table, DEAL_MATCHES_SCHEMA)

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        joined = inner_lookup(isbn_items(batch), editions, "isbn")
        with cached(joined.select(*DEAL_MATCHES_SCHEMA.names).distinct()) as matches:
            append_batch(matches, target, batch_id)
            unmatched_lines = batch.join(matches, "row_id", "left_anti").withColumn(
                "isbn13", lit(None)
            )
            append_batch(unmatched_lines, unmatched_table, batch_id)

    projected = lines.select("row_id", "report_date", "campaign_id", "isbns")
    return start_foreach_batch(projected, match_batch, checkpoint, every)


def read_match_results(target: CatalogTable) -> DataFrame:
    """Read all matched and unmatched lines so far. Unmatched lines have a null ``isbn13``."""
    return (
        target.read().union(target.companion("unmatched").read()).drop(BATCH_ID_COLUMN)
    )
