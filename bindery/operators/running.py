"""Global running totals that avoid moving all rows into a single window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from bindery.functions import ColumnOrName
from bindery.scratch import materialize


def with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into roughly equal partitions and add the partition ID as ``_range``.

    The boundaries are sampled and could change on recomputation, so the result is materialized.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned, "ranges")


def compute_range_prefixes(
    df: DataFrame, column: str, merge: Callable[[str], Column]
) -> DataFrame:
    """For each ``_range``, return partial aggregates of ``column`` covering all preceding ranges.

    Ranges are merged in blocks of 1, 2, 4, ..., and each uses one block per set bit in its ID. No
    task has to process every range, which matters for large values such as sketches.
    """
    n_levels = (df.agg(F.max("_range")).first()[0] or 1).bit_length()
    partials = (
        df.groupBy("_range")
        .agg(merge(column).alias(column))
        .withColumn("level", explode(sequence(lit(0), lit(n_levels - 1))))
        .withColumn("block", expr("shiftright(_range, level)"))
    )
    next_block = (col("block") + 1).alias("block")
    left_siblings = partials.filter("block % 2 = 0").groupBy("level", next_block)
    blocks = left_siblings.agg(merge(column).alias(column))
    return (
        partials.drop(column).join(blocks, ["level", "block"]).select("_range", column)
    )


def with_exclusive_running_total(
    df: DataFrame, output_column: str, value: ColumnOrName, order_by: Sequence[str]
) -> DataFrame:
    """Add ``output_column``: the sum of ``value`` over all preceding rows, 0 for the first row."""
    partitioned = with_range_partition_id(df, order_by)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("total"))
    partition_offset = (
        F.sum("total").over(preceding.orderBy("_range")).alias("_carried")
    )
    local_sum = F.sum(value).over(preceding.partitionBy("_range").orderBy(*order_by))
    return (
        partitioned.join(totals.select("_range", partition_offset), "_range")
        .withColumn(output_column, zeroifnull("_carried") + zeroifnull(local_sum))
        .drop("_range", "_carried")
    )
