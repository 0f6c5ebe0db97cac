"""Distinct counts from theta sketches, which are small, mergeable and independent of row order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    zeroifnull,
)

from bindery.functions import ColumnOrName
from bindery.functions.missing import blank_to_null

# 2**14 hashes: exact up to that many values, a standard error of 0.8% beyond, at most 128 KB.
_LG_NOMINAL_ENTRIES = 14


def build_distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate a string column into a sketch of its distinct values, excluding null and ''."""
    return theta_sketch_agg(blank_to_null(column), _LG_NOMINAL_ENTRIES)


def merged_sketch(sketch: ColumnOrName) -> Column:
    """Aggregate sketches into the sketch of their union."""
    return theta_union_agg(sketch, _LG_NOMINAL_ENTRIES)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Return the sketch's estimated distinct count, or 0 if the sketch is null."""
    return zeroifnull(theta_sketch_estimate(sketch))
