"""Column expressions for cleaning raw values.

All expressions use native Spark functions, are independent of the session time zone, and are safe
under ANSI mode: unparseable values become null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col
