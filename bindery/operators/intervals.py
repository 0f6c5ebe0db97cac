"""Operators for date ranges, defined by the inclusive columns ``start_date`` and ``end_date``.

Windows are partitioned by key. Callers deduplicate identical ranges first, so partition size is
bounded by the number of distinct date ranges, even for a heavily skewed key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from bindery.operators.joins import inner_lookup

_DAYS_PER_BIN = 16
_DAYS_PER_CHUNK = 4096

# No block of more than 2**21 days fits between the years 1 and 9999.
_TOP_LEVEL = 21


def start_order_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by start date, then end date."""
    return Window.partitionBy(*keys).orderBy("start_date", "end_date")


def covered_until(keys: Sequence[str], condition: Column | None = None) -> Column:
    """Return the max end date of a key's preceding ranges, optionally filtered by ``condition``."""
    end = col("end_date") if condition is None else when(condition, col("end_date"))
    return F.max(end).over(
        start_order_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_period_numbers(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign the same ``period`` number to overlapping or adjacent ranges (gaps and islands).

    A range that starts a new period, other than the first, gets the preceding gap as ``gap_days``.
    """
    gap_days = datediff("start_date", covered_until(keys)) - 1
    running_window = start_order_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    with_gaps = ranges.withColumn("gap_days", when(gap_days > 0, gap_days))
    return with_gaps.withColumn("period", count("gap_days").over(running_window))


def join_covering_ranges(
    days: DataFrame, ranges: DataFrame, key: str, day: str
) -> DataFrame:
    """Range-join each distinct ``(key, day)`` to that key's ranges that contain the day.

    The join key includes a date bin, so a range is compared only with nearby days rather than all
    days of a hot key. Open-ended ranges are first clipped to their key's min and max day.
    """

    def day_bin(value: Column) -> Column:
        return floor(unix_date(value) / _DAYS_PER_BIN)

    days = days.select(key, day).distinct()
    bounds = days.groupBy(key).agg(
        F.min(day).alias("_first"), F.max(day).alias("_last")
    )
    start = greatest("start_date", "_first")
    end = least("end_date", "_last")
    binned = (
        inner_lookup(ranges.filter(col("start_date") <= col("end_date")), bounds, key)
        .filter(start <= end)
        .withColumn("_bin", explode(sequence(day_bin(start), day_bin(end))))
    )
    return (
        binned.join(days.withColumn("_bin", day_bin(col(day))), [key, "_bin"])
        .filter(col(day).between(col("start_date"), col("end_date")))
        .drop("_bin", "_first", "_last")
    )


def min_value_per_day(
    days: DataFrame, ranges: DataFrame, keys: Sequence[str], day: str, value: str
) -> DataFrame:
    """Add to each distinct ``(*keys, day)`` row the minimum ``value`` of the ranges containing it.

    Dates are bucketed into blocks of 1, 2, 4, ... days. A range is covered by the first and last
    block of each size that fit inside it, and a day belongs to one block of each size, so the cost
    is independent of range length.
    """
    level = explode(sequence(lit(0), lit(_TOP_LEVEL)))
    size = expr("shiftleft(1, _level)")
    first_block = ceil(unix_date("start_date") / size)
    last_block = floor((unix_date("end_date") + 1) / size) - 1
    blocks = (
        ranges.withColumn("_level", level)
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array(first_block, last_block)))
        .groupBy(*keys, "_level", "_block")
        .agg(F.min(value).alias(value))
    )
    binned = days.withColumn("_level", level).withColumn(
        "_block", floor(unix_date(day) / size)
    )
    joined = binned.join(blocks, [*keys, "_level", "_block"], "left")
    return joined.groupBy(*days.columns).agg(F.min(value).alias(value))


def explode_date_ranges(ranges: DataFrame, output_column: str) -> DataFrame:
    """Explode each range into one row per day. Long ranges are chunked and repartitioned first."""
    start = unix_date("start_date")
    end = unix_date("end_date")
    chunks = ranges.withColumn(
        "_from", explode(sequence(start, end, lit(_DAYS_PER_CHUNK)))
    )
    days = sequence("_from", least(col("_from") + (_DAYS_PER_CHUNK - 1), end))
    return (
        chunks.repartition(
            ranges.sparkSession.sparkContext.defaultParallelism, *chunks.columns
        )
        .withColumn(output_column, explode(days))
        .withColumn(output_column, date_from_unix_date(output_column))
        .drop("start_date", "end_date", "_from")
    )
