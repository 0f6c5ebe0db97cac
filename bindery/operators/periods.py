"""Date spines, missing-period detection and snapshot date helpers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    dayofmonth,
    lit,
    posexplode,
    sort_array,
    trunc,
)

from bindery.functions import ColumnOrName, as_column


def date_spine(
    spark: SparkSession, start: date, end: date, name: str = "date"
) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive; empty if ``start > end``."""
    offsets = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias(name))


def is_closed_month(day: ColumnOrName, start: date, as_of: date | Column) -> Column:
    """Check that ``day`` is on or after ``start`` and begins a month ending before ``as_of``."""
    day = as_column(day)
    return (dayofmonth(day) == 1) & (day >= start) & (day < trunc(lit(as_of), "month"))


def find_missing_periods(loaded: DataFrame, start: date, as_of: date) -> DataFrame:
    """Return closed months whose first day is not in ``loaded.date``, numbered oldest first."""
    calendar = date_spine(loaded.sparkSession, start, as_of)
    months = calendar.filter(is_closed_month("date", start, as_of))
    missing = months.join(loaded.select("date").distinct(), "date", "left_anti")
    sorted_dates = missing.agg(sort_array(collect_list("date")).alias("dates"))
    numbered = sorted_dates.select(posexplode("dates").alias("place", "date"))
    return numbered.select("date", (col("place") + 1).alias("position"))


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect sorted, distinct non-null dates. Size is bounded by the date range, not row count."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def date_array(dates: list[date]) -> Column:
    """Convert a possibly empty list of dates to an array literal."""
    return array(*map(lit, dates)).cast("array<date>")


def filter_latest_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows with the latest date, or all rows if every date is null.

    The date is collected first, since only a literal filter lets the scan prune other snapshots.
    """
    latest = df.agg(F.max(column)).first()[0]
    return df.filter(col(column).eqNullSafe(latest))
