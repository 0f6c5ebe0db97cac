"""Row filters with explicit null handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bindery.functions.missing import all_nonblank


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Unlike ``<>``, this keeps nulls."""
    return df.filter(~col(column).eqNullSafe(value))


def filter_lookup(
    df: DataFrame, required_cols: Sequence[str] = (), flags: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where all ``required_cols`` are non-blank and all ``flags`` are 1; nulls fail."""
    for name in required_cols:
        df = df.filter(all_nonblank(name))
    for name in flags:
        df = df.filter(col(name) == 1)
    return df
