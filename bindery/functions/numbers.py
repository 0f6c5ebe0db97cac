"""Parse numeric values from report fields.

Values are validated with a regex before casting, because Spark's casts also accept exponents,
'NaN' and surrounding control characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_substr

from bindery.functions import ColumnOrName
from bindery.functions.missing import blank_to_null
from bindery.functions.text import strip_chars

_PLAIN_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++) *\z"
_UP_TO_FIRST_DECIMAL_PLACE = r"\A *[+-]?(?:\d++\.?\d?|\.\d)(?=\d*+ *\z)"
_DECORATED_NUMBER = r"\A[^-.\d]*+(-?(?:\d++\.?\d*+|\.\d++))[^-.\d]*+\z"


def parse_decimal(col: ColumnOrName, precision: int, scale: int = 2) -> Column:
    """Parse an optionally signed decimal, rounding half away from zero. Return null on overflow."""
    return regexp_substr(col, lit(_PLAIN_DECIMAL)).try_cast(
        f"decimal({precision},{scale})"
    )


def parse_int(col: ColumnOrName) -> Column:
    """Parse a plain decimal and truncate toward zero, so '3.0' and '3.9' both return 3."""
    number = regexp_substr(col, lit(_UP_TO_FIRST_DECIMAL_PLACE))
    return number.try_cast("decimal(20,1)").try_cast("bigint")


def parse_money(col: ColumnOrName, precision: int = 12) -> Column:
    """Parse a currency amount such as '$1,234.50'."""
    return parse_decimal(strip_chars(col, "$,"), precision)


def parse_metric(col: ColumnOrName) -> Column:
    """Extract a single number from a formatted value such as '1,234.5%', '<0.01%' or '(3.2%)'.

    Percentages are not divided by 100, and parentheses do not indicate a negative value. Values
    with other characters inside the number, such as '-$5' or '1e5', return null.
    """
    number = regexp_extract(strip_chars(col, ","), _DECORATED_NUMBER, 1)
    return blank_to_null(number).cast("double")
