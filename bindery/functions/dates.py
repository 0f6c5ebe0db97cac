"""Parse and format dates in column values, file names and report preambles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    datediff,
    format_string,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    year,
)

from bindery.functions import ColumnOrName

_YEAR = r"(?!0000)(?<century>\d\d)(?<year>\d\d)"
_DATE_PATTERNS = {
    "yyyy-MM-dd": _YEAR + r"-(?<month>\d\d)-(?<day>\d\d)",
    "yyyy-MM-dd HH:mm:ss": _YEAR
    + r"-(?<month>\d\d)-(?<day>\d\d) ([01]\d|2[0-3])(:[0-5]\d){2}",
    "yyyyMMdd": _YEAR + r"(?<month>\d\d)(?<day>\d\d)",
    "M/d/yyyy": r"(?<month>\d\d?)/(?<day>\d\d?)/" + _YEAR,
    "M/d/yy": r"(?<century>\d\d) (?<month>\d\d?)/(?<day>\d\d?)/(?<year>\d\d)",
}


def parse_date(col: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a valid date that exactly matches ``fmt``, returning null otherwise.

    Supported formats are 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss', 'yyyyMMdd', 'M/d/yyyy' and 'M/d/yy'.
    Unlike ``to_date``, the result is independent of the session time zone and time parser policy.
    """
    if fmt == "M/d/yy":
        col = _prepend_century(col)
    pattern = rf"\A{_DATE_PATTERNS[fmt]}\z"
    date_str = regexp_substr(col, lit(pattern))
    if not fmt.startswith("yyyy-MM-dd"):
        date_str = regexp_replace(
            date_str, pattern, "${century}${year}-${month}-${day}"
        )
    return date_str.try_cast("date")


def parse_file_date(file_name: ColumnOrName, fmt: str = "yyyyMMdd") -> Column:
    """Parse the date from a file name ending in '_<date>.csv'."""
    return parse_date(regexp_extract(file_name, r"_([\d-]+)\.csv\z", 1), fmt)


def parse_report_period_start(col: ColumnOrName) -> Column:
    """Parse the start date of a report period such as 'Viewing=[8/1/19 - 8/31/19]'."""
    start = regexp_extract(col, r"\A[^=]*=([^-]*)-", 1)
    return parse_date(trim(replace(start, lit("["))), "M/d/yy")


def format_period(date_col: ColumnOrName, fmt: str, template: str = "%s") -> Column:
    """Format a date and substitute it for '%s' in ``template`` to build a label or file name."""
    return format_string(template, date_format(date_col, fmt))


def days_between(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference between two dates in days."""
    return F.abs(datediff(left, right))


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for window frames and detecting consecutive months."""
    return year(date_col) * 12 + month(date_col)


def _prepend_century(col: ColumnOrName) -> Column:
    """Prefix a date ending in a two-digit year with its century: 19 for 69-99, otherwise 20."""
    return regexp_replace(concat(lit("20 "), col), r"\A20(?=.*(69|[7-9]\d)\z)", "19")
