"""Test benchmark contamination detection against brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bindery.llm.decontamination import drop_contaminated, find_contamination
from bindery.llm.queries import benchmark_overlap
from bindery.llm.wu_manber import PatternSet
from tests.comparing import assert_rows_equal
from tests.llm.corpora import assert_leading_columns_match_sql


@settings(max_examples=150)
@given(st.integers(1, 7), st.integers(1, 9), st.integers(0, 900), st.integers(0, 99))
def test_wu_manber_search_finds_all_matches(pattern_length, vocab_size, n_words, seed):
    rng = np.random.default_rng(seed)
    word_ids = rng.integers(vocab_size, size=n_words, dtype=np.uint32)
    patterns = rng.integers(vocab_size, size=(6, pattern_length), dtype=np.uint32)
    for start in range(0, n_words - pattern_length + 1, 51):
        word_ids[start : start + pattern_length] = rng.choice(patterns)
    expected = [
        (start, pattern_id)
        for start in range(n_words)
        for pattern_id, pattern in enumerate(patterns.tolist())
        if word_ids[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*PatternSet(patterns).search(word_ids))) == expected


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    assert_leading_columns_match_sql(
        benchmark_overlap(spark, corpus_dir), "benchmark_overlap", corpus_dir
    )


@pytest.mark.parametrize("block_bytes", [12, 1 << 20])
def test_matched_spans_and_items_are_independent_of_block_size(frame, block_bytes):
    items = (
        (10, "a b c d"),
        (9, "C, d; e"),
        (9, "z"),
        (None, "z"),
        (3, None),
        (4, "p q r"),
    )
    benchmark = frame("item_id int, text string", *items)
    rows = [
        (1, "x A-b c d e x z"),
        (1, "x A-b c d e x z"),
        (1, "ends in p q"),
        (None, "r a b"),
    ]
    corpus = frame("doc_id long, text string", *rows)
    options = {"window_words": 3, "block_bytes": block_bytes}

    actual = find_contamination(corpus, benchmark, **options).collect()
    contaminated = (1, 8, 6, [(1, 6), (7, 8)], ["", "10", "9"])
    assert_rows_equal(
        actual, [contaminated, contaminated, (1, 4, 0, [], []), (None, 3, 0, [], [])]
    )
    assert_rows_equal(drop_contaminated(corpus, benchmark, **options), rows[2:])


def test_empty_benchmark_yields_no_contamination(frame, texts):
    actual = find_contamination(texts("a b"), frame("item_id long, text string"))
    assert_rows_equal(actual, [(0, 2, 0, [], [])])
