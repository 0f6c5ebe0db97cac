"""Monitor file arrivals in the landing folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    length,
    make_dt_interval,
    sha2,
    substring_index,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from bindery.sinks.tables import CatalogTable
from bindery.streaming.sinks import (
    append_batch,
    create_batch_table,
    start_file_foreach_batch,
)


def start_arrival_log(
    files: DataFrame, target: CatalogTable, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Log each file's feed, hour, size and SHA-256 digest. The content is never shuffled."""
    create_batch_table(target, _build_arrival_records(files).schema)

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(_build_arrival_records(batch), target, batch_id)

    return start_file_foreach_batch(files, log_batch, target, checkpoint, every)


def aggregate_hourly_arrivals(target: CatalogTable) -> DataFrame:
    """Count files, bytes, empty files and files with duplicate content, by feed and hour.

    Duplicates are identified at read time, because a late-arriving file may turn out to be the
    earliest with its content.
    """
    arrivals = target.read()
    group_keys = ["feed", "hour_start"]
    totals = arrivals.groupBy(*group_keys).agg(
        count("*").alias("n_files"),
        F.sum("size").alias("n_bytes"),
        count_if(col("size") == 0).alias("n_empty"),
    )
    first_seen = arrivals.groupBy("feed", "digest").agg(
        F.min("hour_start").alias("hour_start")
    )
    return (
        totals.join(first_seen.groupBy(*group_keys).count(), group_keys, "left")
        .withColumn("n_redelivered", col("n_files") - zeroifnull("count"))
        .drop("count")
    )


def _build_arrival_records(files: DataFrame) -> DataFrame:
    day_start = col("landed_at").cast("date").cast("timestamp_ntz")
    return files.select(
        "file_id",
        substring_index("file_path", "/", 1).alias("feed"),
        (day_start + make_dt_interval(hours=hour("landed_at"))).alias("hour_start"),
        length("content").alias("size"),
        sha2("content", 256).alias("digest"),
    )
