"""Test quality rule counts against SQL, distances against their formula, and verdicts against labels."""

import math
from statistics import fmean

import numpy as np
import pytest

from bindery.llm.quality_rules import (
    assess_quality,
    debiased_js_distance,
    learn_reference_profiles,
)
from bindery.llm.queries import quality_verdicts
from tests.comparing import assert_rows_equal
from tests.llm.corpora import assert_leading_columns_match_sql, generate_text, stored


def test_repetition_counts_match_reference_sql(spark, corpus_dir):
    assert_leading_columns_match_sql(
        quality_verdicts(spark, corpus_dir), "repetition_counts", corpus_dir
    )


def test_jensen_shannon_distance_corrects_for_sampling_bias():
    counts = np.array([[10**9, 0], [10**9, 10**9], [1, 2], [0, 0]])
    reference = np.array([0.5, 0.5])
    skewed_distance = math.sqrt(
        (math.log2(4 / 3) + (math.log2(2 / 3) + math.log2(2)) / 2) / 2
    )
    assert debiased_js_distance(counts, reference)[:3] == pytest.approx(
        [skewed_distance, 0, 0], abs=1e-6
    )
    assert debiased_js_distance(counts[:1], np.array([0.0, 1.0])) == pytest.approx([1])


def test_reference_profiles_contain_most_frequent_normalized_words(documents):
    rows = [(1, "The cat, the dog.", "en", None), (2, "(THE) dog ant", "en", None)]
    train_df = documents(*rows, (3, "lone", "xx", None), (4, None, "yy", None))
    (english_profile,) = learn_reference_profiles(train_df, common_words=3, min_words=2)
    assert english_profile.common_words.to_pylist() == ["the", "dog", "ant"]
    assert english_profile.word_shares == pytest.approx(np.array([3, 2, 1, 1]) / 7)


def test_low_quality_documents_are_rejected_with_correct_reason(documents, texts):
    train_rows = [
        (n, generate_text(300, n, lang), lang, None)
        for n in range(6)
        for lang in ("en", "de")
    ]
    words = generate_text(200, 9).split()
    cases = {
        generate_text(50, 7): ("en", None),
        generate_text(200, 8, "de"): ("de", None),
        generate_text(49, 7): ("en", "short"),
        f"{generate_text(60, 7)} {generate_text(21, 7)}": ("en", "repetitive"),
        f"{generate_text(60, 7)} {generate_text(20, 7)}": ("en", None),
        "### ".join(words): ("en", "characters"),
        " ".join(words).upper(): ("en", "characters"),
        " ".join(f"{word}s" for word in words).replace(".s", "s.")
        + " the": ("en", "words"),
    }
    verdicts_df = assess_quality(
        texts(*cases), learn_reference_profiles(documents(*train_rows))
    )
    expected = [
        (n, lang, reason, reason is None)
        for n, (lang, reason) in enumerate(cases.values())
    ]
    assert_rows_equal(
        verdicts_df.select("doc_id", "reference", "reason", "kept"), expected
    )


def test_only_count_rules_apply_without_reference_profiles(texts):
    verdicts_df = assess_quality(texts(generate_text(60, 1).upper(), None), [])
    expected = [(0, True, None), (1, False, None)]
    assert_rows_equal(verdicts_df.select("doc_id", "kept", "word_distance"), expected)


def test_verdicts_agree_with_unseen_labels(spark, data_root):
    labels = stored(data_root / "sf0.01", "labels")
    verdicts = (
        quality_verdicts(spark, str(data_root / "sf0.01"))
        .filter("not base_failed")
        .collect()
    )
    for quality in (0, 1):
        labeled_rows = [
            row
            for row in verdicts
            if labels.get(row.doc_id, {}).get("quality") == quality
        ]
        assert fmean(row.kept == quality for row in labeled_rows) > 0.98
