"""Clean, split and extract substrings from free text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    instr,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    translate,
    trim,
    when,
)

from bindery.functions import ColumnOrName


def strip_html(text: ColumnOrName) -> Column:
    """Remove HTML tags that open and close on the same line. Keep entities and any unmatched '<'."""
    # An unclosed '<' consumes and restores the rest of its line, which keeps the scan linear.
    return regexp_replace(text, r"<(?:[^>\n]*+>)|(<[^>\n]*+)", "$1")


def strip_chars(text: ColumnOrName, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    for char in chars:
        text = replace(text, lit(char))
    return text


def replace_literal(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of ``old``, treating it as a literal string rather than a regex."""
    return replace(text, lit(old), lit(new))


def fold_ascii(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase only A-Z for locale-independent matching."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def extract_after(text: ColumnOrName, marker: str, length: int) -> Column:
    """Return up to ``length`` characters after the first ``marker``, or null if it is not found."""
    marker_pos = instr(text, marker)
    return when(marker_pos > 0, substring(text, marker_pos + len(marker), length))


def split_trim(text: ColumnOrName) -> Column:
    """Split on commas and trim Unicode whitespace from each item, keeping empty items."""
    # ``split`` would recompile a non-trivial regex for every row; ``regexp_replace`` does not.
    return split(regexp_replace(text, r"(?U)(?<![^,])\s++|\s++(?![^,])", ""), ",")


def first_or_default(items: ColumnOrName, default: Column) -> Column:
    """Return the first array element, or ``default`` if it is missing or null."""
    return coalesce(get(items, 0), default)
