"""Item co-occurrence counts that scale to arbitrarily large groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)


def count_cooccurrences(
    members: DataFrame, group: str, item: str, size: str, items_per_chunk: int = 256
) -> DataFrame:
    """Return ``(first, second, n_groups)`` for each co-occurring pair, with ``first < second``.

    ``members`` has one row per group and item, with the group's item count in the ``size`` column.
    Large groups are hashed into chunks, and each pair of chunks is processed as a separate tile, so
    no task holds a whole large group or generates all of its pairs. A small group is a single tile.
    """
    n_chunks = ceil(col(size) / items_per_chunk)
    chunk = col("_chunk")
    low = least(chunk, "_partner")
    high = greatest(chunk, "_partner")
    tiles = (
        members.withColumn("_chunk", pmod(xxhash64(item), n_chunks))
        .withColumn("_partner", explode(sequence(lit(0), n_chunks - 1)))
        .groupBy(group, low.alias("_low"), high.alias("_high"))
        .agg(
            collect_list(when(chunk == low, col(item))).alias("one"),
            collect_list(when(chunk == high, col(item))).alias("other"),
        )
    )
    return (
        tiles.withColumn("one", explode("one"))
        .withColumn("other", explode("other"))
        .filter((col("_low") < col("_high")) | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("first"),
            greatest("one", "other").alias("second"),
        )
        .agg(count("*").alias("n_groups"))
    )
