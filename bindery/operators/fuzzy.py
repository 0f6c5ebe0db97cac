"""Exact similarity join for strings within edit distance two, using blocking to avoid a cross join.

Each string is split into a fixed number of segments. Two edits affect at most two of them, so a
matching string agrees on all the others. Each choice of two segments to omit therefore defines a
*block*, and only strings that share a block are compared.

Strings generated from the same template fall into the same blocks. These oversized blocks are
split further using the omitted segments: they are also within two edits of each other, so they
become equal after deleting at most two characters from each (symmetric deletion).
"""

from itertools import combinations, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode_outer,
    expr,
    floor,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from bindery.concurrency import run_concurrently
from bindery.scratch import materialize

MAX_EDITS = 2

_N_SEGMENTS = 6


class _GapPattern(NamedTuple):
    """Two omitted segment ranges (gaps), each with the change in length caused by edits."""

    first_from: int
    first_to: int
    first_growth: int
    second_from: int
    second_to: int
    second_growth: int


def find_fuzzy_matches(
    probes: DataFrame, candidates: DataFrame, split_threshold: int = 128
) -> DataFrame:
    """Return all ``(probe, candidate, distance)`` rows with a Levenshtein distance of at most two.

    Each input has one string column. ``probes`` should be the smaller input, as its strings are
    assigned to more blocks. Blocks with more than ``split_threshold`` candidates are split; this
    only affects performance, never the result.
    """
    patterns = _enumerate_gap_patterns()
    same_length_patterns = [
        pattern
        for pattern in patterns
        if pattern.first_growth == pattern.second_growth == 0
    ]
    probe_blocks, candidate_blocks = run_concurrently(
        probes.sparkSession,
        lambda: _assign_blocks(probes, patterns),
        lambda: _assign_blocks(candidates, same_length_patterns),
    )
    block_sizes = candidate_blocks.groupBy("block").agg(count("*").alias("crowd"))
    oversized_blocks = materialize(
        block_sizes.filter(col("crowd") > split_threshold), "crowded-blocks"
    )
    # Force a sort-merge join: Spark estimates both sides from the stored strings, and might
    # broadcast a side that is a hundred times larger than its estimate.
    return (
        _build_join_keys(probe_blocks, oversized_blocks, "probe")
        .join(
            _build_join_keys(candidate_blocks, oversized_blocks, "candidate").hint(
                "merge"
            ),
            "key",
        )
        .select("probe", "candidate")
        .distinct()
        .withColumn("distance", levenshtein("probe", "candidate", MAX_EDITS))
        .filter(col("distance") >= 0)
    )


def _enumerate_gap_patterns() -> list[_GapPattern]:
    """List gap patterns: adjacent segments form one gap of up to two edits, others get one each."""
    patterns = []
    for i, j in combinations(range(_N_SEGMENTS), 2):
        if j == i + 1:
            patterns += [
                _GapPattern(i, j + 1, growth, j + 1, j + 1, 0)
                for growth in (-2, -1, 0, 1, 2)
            ]
        else:
            patterns += [
                _GapPattern(i, i + 1, g, j, j + 1, h)
                for g, h in product((-1, 0, 1), repeat=2)
            ]
    return patterns


def _assign_blocks(texts: DataFrame, patterns: list[_GapPattern]) -> DataFrame:
    """Return the ``block`` and ``left_out`` characters for each distinct string and gap pattern."""
    texts = materialize(texts.toDF("text").dropna().distinct(), "texts")
    # Strings are small on disk but expensive to segment, so the scan yields too few partitions.
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, len(texts.inputFiles())
    )
    pattern_array = expr(
        f"array({', '.join(f'struct{tuple(pattern)}' for pattern in patterns)})"
    )
    exploded = texts.repartition(n_partitions).select(
        "text", inline(pattern_array).alias(*_GapPattern._fields)
    )

    pattern = _GapPattern(*map(col, _GapPattern._fields))
    base_length = length("text") - pattern.first_growth - pattern.second_growth

    def segment_offset(segment: Column) -> Column:
        return floor(base_length * segment / _N_SEGMENTS).cast("int")

    offsets = [
        lit(0),
        segment_offset(pattern.first_from),
        segment_offset(pattern.first_to) + pattern.first_growth,
        segment_offset(pattern.second_from) + pattern.first_growth,
        segment_offset(pattern.second_to)
        + pattern.first_growth
        + pattern.second_growth,
        length("text"),
    ]
    prefix, first_gap, middle, second_gap, suffix = (
        substring("text", start + 1, end - start) for start, end in pairwise(offsets)
    )
    is_valid = (
        (base_length >= 0) & (offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4])
    )
    return exploded.filter(is_valid).select(
        "text",
        xxhash64(
            base_length, pattern.first_from, pattern.second_to, prefix, middle, suffix
        ).alias("block"),
        concat(first_gap, second_gap).alias("left_out"),
    )


def _build_join_keys(
    blocks: DataFrame, oversized_blocks: DataFrame, output_col: str
) -> DataFrame:
    """Build join keys; oversized blocks get one per deletion of up to two omitted characters."""
    omitted_chars = when(isnotnull("crowd"), col("left_out"))
    variants = blocks.join(oversized_blocks, "block", "left").withColumns(
        {"part": omitted_chars, "place": lit(1)}
    )
    for _ in range(MAX_EDITS):
        variants = variants.withColumn(
            "place", explode_outer(_next_deletion_positions())
        )
        variants = variants.withColumn("part", overlay("part", lit(""), "place", 1))
    return variants.select(
        xxhash64("block", "part").alias("key"), col("text").alias(output_col)
    )


def _next_deletion_positions() -> Column:
    """Return one position per run of equal characters from ``place`` on, plus a no-op position."""

    def is_run_start(pos: Column) -> Column:
        differs_from_previous = substring("part", pos, 1) != substring(
            "part", pos - 1, 1
        )
        return (pos == col("place")) | differs_from_previous

    return F.filter(sequence("place", length("part") + 1), is_run_start)
