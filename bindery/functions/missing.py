"""Handle missing values: nulls, empty strings and sentinel strings from upstream exports."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, when

from bindery.functions import ColumnOrName, as_column

# Strings that represent a missing value in exported documents.
SENTINELS = ("nan", "None")


def all_nonblank(*cols: ColumnOrName) -> Column:
    """Build a filter predicate requiring every column to be non-null and non-empty."""
    return reduce(and_, (as_column(col) != "" for col in cols))


def blank_to_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(col, lit(""))


def null_to_blank(col: ColumnOrName) -> Column:
    """Replace nulls with an empty string."""
    return coalesce(col, lit(""))


def sentinels_to_blank(
    col: ColumnOrName, sentinels: Sequence[str] = SENTINELS
) -> Column:
    """Replace values that exactly match one of ``sentinels`` with an empty string."""
    col = as_column(col)
    return when(col.isin(*sentinels), "").otherwise(col)
