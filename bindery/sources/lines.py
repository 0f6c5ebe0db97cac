"""Read numbered lines and CSV records from directory-backed files, using many tasks per file.

Spark's text source splits each file into blocks. Values that depend on preceding lines, such as
line numbers, are computed with one window within each block and another across a file's blocks.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    last,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from bindery.functions.csv_text import ends_in_quotes
from bindery.scratch import materialize

_BLOCK_KEY = ["uri", "block"]
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")

# A block's possible initial states: outside quotes (0) or inside a quoted cell (1).
_QUOTE_STATES = (0, 1)


def read_numbered_lines(files: DataFrame) -> DataFrame:
    """Split files on line feeds and return each ``line``, its ``uri`` and 1-based ``line_no``."""
    lines = materialize(_with_line_positions(_scan_lines(files)), "lines")
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    offset = (_sum_preceding_blocks(col("n")) - col("first") + 1).alias("shift")
    joined = lines.join(
        materialize(blocks.select(*_BLOCK_KEY, offset), "blocks"), _BLOCK_KEY
    )
    return joined.select("uri", (col("place") + col("shift")).alias("line_no"), "line")


def read_numbered_records(
    files: DataFrame, first_blocks_only: bool = False
) -> DataFrame:
    """Return each non-empty CSV ``record`` with its ``uri`` and 1-based ``record_no``.

    A task cannot know whether its block starts inside a quoted cell, so it evaluates both states.
    The actual state is then resolved from the preceding blocks.
    """
    raw_lines = (
        _scan_lines(files).filter("block = 0")
        if first_blocks_only
        else _scan_lines(files)
    )
    lines = materialize(_with_both_quote_states(raw_lines), "csv-lines")
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        *(
            max_by(f"open_{state}", "place").alias(f"open_{state}")
            for state in _QUOTE_STATES
        ),
        *(F.max(f"begun_{state}").alias(f"begun_{state}") for state in _QUOTE_STATES),
    )
    initial_states = (
        blocks.withColumn("open", _ends_inside_quotes(0, _file_block_window()))
        .withColumn("quoted", lag("open", default=False).over(_file_block_window()))
        .select(
            *_BLOCK_KEY,
            "quoted",
            _sum_preceding_blocks(_select_by_quote_state("begun")).alias("earlier"),
        )
    )
    # Materialize the states so Spark knows their size and can join without reshuffling the lines.
    resolved = lines.join(
        materialize(initial_states, "blocks"), _BLOCK_KEY
    ).withColumns(
        {
            "record_no": col("earlier") + _select_by_quote_state("begun"),
            "cut": _select_by_quote_state("cut"),
        }
    )
    fragments = sort_array(collect_list(struct("block", "place", "line")))["line"]
    multiline_record = regexp_replace(array_join(fragments, ""), r"(?:\r\n?|\n)\z", "")
    return (
        resolved.filter(~col("cut") & _is_non_empty_line())
        .select("uri", "record_no", rtrim("line", lit("\r\n")).alias("record"))
        .union(resolved.filter("cut").groupBy("uri", "record_no").agg(multiline_record))
    )


def _scan_lines(files: DataFrame) -> DataFrame:
    """Read the files as text lines.

    This collects the paths to the driver, where Spark's file listing already holds them.
    """
    spark = files.sparkSession
    uris = [unquote(uri) for (uri,) in files.select("uri").collect()]
    paths = [_GLOB_METACHARACTERS.sub(r"\\\g<0>", uri) for uri in uris]
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        make_valid_utf8("value").alias("line"),
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Number each block's lines consecutively. The numbers are stable only once materialized."""
    return lines.withColumn("place", monotonically_increasing_id())


def _with_both_quote_states(raw_lines: DataFrame) -> DataFrame:
    """Return each line with its terminator and its parser state for both initial quote states.

    ``open_*`` flags lines that end inside quotes, ``begun_*`` is the running count of records
    started in the block, and ``cut_*`` flags fragments of a multiline record.
    """
    terminated = concat("line", lit("\n"))
    parts = when(
        terminated.contains("\r"), split(terminated, r"(?<=\r)(?!\n)")
    ).otherwise(array(terminated))
    lines = _with_line_positions(
        raw_lines.select(*_BLOCK_KEY, explode(parts).alias("line"))
    )
    window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    line_states = lines.withColumns(
        {f"open_{s}": ends_in_quotes("line", bool(s)) for s in _QUOTE_STATES}
    )
    line_states = line_states.withColumns(
        {f"open_{s}": _ends_inside_quotes(s, window) for s in _QUOTE_STATES}
    )
    is_continuation = {
        s: lag(f"open_{s}", default=bool(s)).over(window) for s in _QUOTE_STATES
    }
    return line_states.withColumns(
        {f"cut_{s}": is_continuation[s] | col(f"open_{s}") for s in _QUOTE_STATES}
        | {
            f"begun_{s}": _is_non_empty_line() & ~is_continuation[s]
            for s in _QUOTE_STATES
        }
    ).withColumns(
        {f"begun_{s}": count_if(f"begun_{s}").over(window) for s in _QUOTE_STATES}
    )


def _ends_inside_quotes(initial_state: int, window: WindowSpec) -> Column:
    """Return whether the text up to the current row of ``window`` ends inside quotes.

    Each line or block preserves the quote state, toggles it, or resets it to a fixed value. The
    result is the last reset value (or ``initial_state``) with all subsequent toggles applied.
    """
    if_closed = col("open_0")
    if_open = col("open_1")
    n_toggles = count_if(if_closed & ~if_open).over(window)
    last_reset = last(
        when(if_closed == if_open, if_closed.cast("int") + n_toggles), ignorenulls=True
    )
    return (coalesce(last_reset.over(window), lit(initial_state)) + n_toggles) % 2 == 1


def _file_block_window() -> WindowSpec:
    return Window.partitionBy("uri").orderBy("block")


def _sum_preceding_blocks(count: Column) -> Column:
    return F.sum(count).over(_file_block_window()) - count


def _select_by_quote_state(prefix: str) -> Column:
    return when(col("quoted"), col(f"{prefix}_1")).otherwise(col(f"{prefix}_0"))


def _is_non_empty_line() -> Column:
    return ~col("line").isin("\n", "\r\n", "\r")
