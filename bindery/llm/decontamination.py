"""Benchmark decontamination using word-level Wu-Manber multi-pattern matching.

The benchmark is sent to tasks in size-bounded blocks, and each block requires one scan of the
corpus. Document text is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from bindery.llm.arrays import to_list_array, count_pairs, lengths_to_offsets, take_rows
from bindery.llm.corpus import let, sanitized_text
from bindery.llm.texts import Columns, split_alphanumeric_words, apply_text_udf
from bindery.llm.wu_manber import PatternSet
from bindery.operators.joins import left_lookup
from bindery.operators.running import with_exclusive_running_total
from bindery.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the n-grams of ``window_words`` words that each document shares with a benchmark item.

    ``benchmark`` has columns ``(item_id, text)``. Tokenization lowercases A-Z and splits on
    non-alphanumeric ASCII. Items shorter than the window must match in full, and items with no
    words never match.

    The result has ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (zero-based,
    end-exclusive ranges of matched words) and ``item_ids`` (distinct matching IDs as sorted
    strings, with a null ID reported as '').
    """
    join_keys = ["doc_id", "text_hash"]
    report = None
    for search in _build_block_searches(benchmark, window_words, block_bytes):
        scan = documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), search.alias("in")
        )
        matches = scan.select(*join_keys, "in.*")
        report = (
            matches
            if report is None
            else materialize(_merge_matches(report, matches, join_keys), "hits")
        )
    return report.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        _positions_to_spans(col("hits")).alias("spans"),
        array_sort("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that match the benchmark, as defined by ``find_contamination``."""
    for block, search in enumerate(
        _build_block_searches(benchmark, window_words, block_bytes)
    ):
        # Materialize between blocks so that a task holds only one block in memory at a time.
        remaining = materialize(documents, "uncontaminated") if block else documents
        documents = remaining.filter(F.size(search["hits"]) == 0)
    return documents


class _ItemIndex:
    """Inverted index from distinct word n-grams to benchmark items, grouped by n-gram length."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_alphanumeric_words(items["text"])
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._vocabulary = words.vocabulary
        self._item_ids = encoded_ids.dictionary
        lengths = np.minimum(words.counts, window_words)[words.owners]
        in_bounds = np.arange(len(lengths)) + lengths <= words.offsets[1:][words.owners]
        self._windows = []
        for length in np.unique(lengths):
            starts = np.flatnonzero(in_bounds & (lengths == length))
            windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
                starts
            ]
            patterns, pattern_idx = np.unique(
                windows.view(np.uint32), axis=0, return_inverse=True
            )
            item_idx = encoded_ids.indices.to_numpy()[words.owners[starts]]
            posting_keys, postings, _ = count_pairs(
                pattern_idx, item_idx, len(self._item_ids)
            )
            self._windows.append(
                (
                    PatternSet(patterns),
                    postings,
                    lengths_to_offsets(np.bincount(posting_keys)),
                )
            )

    def search(self, texts: pa.Array) -> Columns:
        """Return each text's word count, matched word positions and matching item IDs."""
        words = split_alphanumeric_words(texts)
        vocab_idx = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        word_ids = vocab_idx.to_numpy().view(np.uint32)[words.codes]
        hit_mask = np.zeros(len(word_ids), bool)
        doc_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, postings, posting_offsets in self._windows:
            starts, pattern_idx = matcher.search(word_ids)
            within_doc = (
                words.owners[starts] == words.owners[starts + matcher.length - 1]
            )
            starts = starts[within_doc]
            pattern_idx = pattern_idx[within_doc]
            for pos in range(matcher.length):
                hit_mask[starts + pos] = True
            doc_idx, pattern_idx, _ = count_pairs(
                words.owners[starts], pattern_idx, len(matcher.patterns)
            )
            item_idx, offsets = take_rows(postings, posting_offsets, pattern_idx)
            doc_item_pairs.append(
                np.stack([np.repeat(doc_idx, np.diff(offsets)), item_idx])
            )
        pair_doc_idx, item_idx, _ = count_pairs(
            *np.hstack(doc_item_pairs), len(self._item_ids)
        )
        doc_idx = words.owners[hit_mask]
        return {
            "n_words": words.counts,
            "hits": to_list_array(
                np.flatnonzero(hit_mask) - words.offsets[doc_idx], doc_idx, len(texts)
            ),
            "item_ids": to_list_array(
                self._item_ids.take(item_idx), pair_doc_idx, len(texts)
            ),
        }


def _build_block_searches(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[Column]:
    """Yield a search expression per benchmark block (at least one). Items never span blocks."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    size = octet_length("item_id") + octet_length("text") + 1
    items = with_exclusive_running_total(
        benchmark.select(item_id, sanitized_text()), "offset", size, ["text"]
    )
    blocks = materialize(
        items.withColumn("block", floor(col("offset") / block_bytes)), "items"
    )
    for block in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        index = _ItemIndex(blocks.filter(col("block") == block).toArrow(), window_words)
        yield apply_text_udf(
            index.search, "n_words long, hits array<long>, item_ids array<string>"
        )


def _merge_matches(
    report: DataFrame, matches: DataFrame, join_keys: list[str]
) -> DataFrame:
    new_matches = matches.filter(F.size("hits") > 0).dropDuplicates(join_keys)
    new_matches = new_matches.select(
        *join_keys, struct("hits", "item_ids").alias("further")
    )
    merged_cols = {
        c: coalesce(array_union(c, f"further.{c}"), c) for c in ("hits", "item_ids")
    }
    return (
        left_lookup(report, new_matches, join_keys)
        .withColumns(merged_cols)
        .drop("further")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge distinct positions into contiguous, end-exclusive spans."""

    def build_spans(sorted_pos: Column) -> Column:
        starts = F.filter(
            sorted_pos, lambda pos, i: ~get(sorted_pos, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            sorted_pos, lambda pos, i: ~get(sorted_pos, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
        )

    return let(sort_array(positions), build_spans)
