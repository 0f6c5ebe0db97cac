"""Validate and normalize ISBN-13 values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, rlike, substring, when

from bindery.functions import ColumnOrName
from bindery.functions.text import strip_chars


def has_isbn_format(text: ColumnOrName) -> Column:
    """Check whether the text is exactly 13 ASCII digits starting with 978 or 979."""
    return rlike(text, lit(r"\A97[89]\d{10}\z"))


def is_valid_isbn(text: ColumnOrName) -> Column:
    """Validate the format and checksum: digits weighted 1, 3, 1... must sum to a multiple of 10."""
    # ASCII codes can replace the digits: their offset of 48 adds 1,200 to the sum, which is 0 mod 10.
    ascii_codes = [F.ascii(substring(text, pos, 1)) for pos in range(1, 14)]
    checksum = sum(ascii_codes[0::2]) + 3 * sum(ascii_codes[1::2])
    return when(has_isbn_format(text), checksum % 10 == 0).otherwise(False)


def clean_isbn(text: ColumnOrName) -> Column:
    """Remove manual-entry and spreadsheet artifacts: spaces, hyphens and one trailing '.0'."""
    return regexp_replace(strip_chars(text, " -"), r"\.0\z", "")
