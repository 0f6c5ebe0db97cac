"""Column expressions for parsing CSV text stored in a string column.

Supports comma delimiters, doubled-quote escapes, multiline quoted fields and any line ending.

Spark's CSV source cannot skip a preamble line, number records, or resolve column order per file,
and ``from_csv`` needs the column count in advance. These expressions avoid those limitations.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, regexp_replace, when

from bindery.functions import ColumnOrName, as_column
from bindery.functions.missing import blank_to_null

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_CELL = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"

# Matches any complete fields followed by an unterminated quoted field at the end of the input.
_UNCLOSED_QUOTE = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+[,\r\n])*+"(?:[^"]++|"")*+\z'
)

# Within a quoted field, captures the text up to the next quote, then either the second quote of
# an escaped pair or everything after the closing quote.
_QUOTED_SEGMENT = r'(?s)(?:\A"|\G(?!\A))([^"]*+)(?:"("|.*+))?'


def split_csv_records(text: ColumnOrName) -> Column:
    """Split file contents into CSV records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def ends_in_quotes(text: ColumnOrName, starts_in_quotes: bool = False) -> Column:
    """Check whether a file or line ends inside a quoted field."""
    text = as_column(text)
    has_unclosed_quote = (concat(lit('"'), text) if starts_in_quotes else text).rlike(
        _UNCLOSED_QUOTE
    )
    return when(text.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)


def split_csv_cells(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes. Use ``csv_value`` to unquote them."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def csv_value(cell: Column) -> Column:
    """Unquote a CSV field. Empty fields, quoted or not, become null."""
    return blank_to_null(regexp_replace(cell, _QUOTED_SEGMENT, "$1$2"))
