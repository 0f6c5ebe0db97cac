"""Test language ID: out-of-place distances against a Python reference, and held-out accuracy."""

from collections import Counter
from statistics import fmean

import pytest
import regex

from bindery.llm.language_id import identify_languages, learn_profiles
from bindery.llm.queries import document_languages
from tests.comparing import assert_rows_equal
from tests.llm.corpora import get_fold, generate_text, stored, write_corpus


def ranks(text, top_k):
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    sorted_ngrams = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:top_k])}


def test_distances_match_reference_implementation(documents, texts):
    samples = {
        "de": generate_text(300, 1, "de"),
        "en": generate_text(300, 2),
        "ja": "吾輩は猫である 𠮷田 नमस्ते",
    }
    training_rows = [(0, text, lang, None) for lang, text in samples.items()]
    profiles = learn_profiles(
        documents(*training_rows, (1, "unlabelled " * 99, None, None)), size=60
    )
    input_texts = [
        generate_text(80, 3),
        generate_text(5, 4, "de"),
        "猫で 𠮷",
        "A-b'c 12x",
        "ÜBER!!",
        generate_text(900, 5),
    ]
    expected = []
    for doc_id, text in enumerate(input_texts):
        doc_ranks, distances = ranks(text, 40), []
        for lang, sample in samples.items():
            lang_ranks = ranks(sample, 60)
            penalties = [
                abs(lang_ranks[g] - rank) if g in lang_ranks else 60
                for g, rank in doc_ranks.items()
            ]
            distances.append((fmean(penalties) / 60, lang))
        (best, lang), (second_best, _), _ = sorted(distances)
        expected.append((doc_id, lang, (second_best - best) / second_best, best))
    assert_rows_equal(
        identify_languages(texts(*input_texts), profiles, document_grams=40), expected
    )


def test_ties_break_alphabetically_and_texts_without_letters_are_undetermined(
    documents, texts
):
    identical_profiles = learn_profiles(
        documents((1, "same", "b", None), (2, "same", "a", None))
    )
    input_df = texts("same", None, "", "12 ... 📚 \u0301")
    undetermined = [(doc_id, "und", 0.0, 1.0) for doc_id in range(4)]
    assert_rows_equal(
        identify_languages(input_df, identical_profiles),
        [(0, "a", 0.0, 0.0), *undetermined[1:]],
    )
    assert_rows_equal(
        identify_languages(input_df, learn_profiles(documents())), undetermined
    )


def test_held_out_accuracy_exceeds_threshold(spark, data_root):
    docs_by_id = stored(data_root / "sf0.01")
    predictions = document_languages(spark, str(data_root / "sf0.01")).collect()
    assert all(row.held_out == (get_fold(row.doc_id, 3) == 1) for row in predictions)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        fmean(
            row.lang_pred == docs_by_id[row.doc_id]["lang"]
            for row in predictions
            if row.held_out
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(20, n), "leak" if get_fold(n, 3) == 1 else "en", None)
        for n in range(12)
    ]
    predictions = document_languages(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(predictions.select("lang_pred").distinct(), [("en",)])


def test_raises_when_label_count_exceeds_max_languages(documents):
    training_df = documents(*((n, "many letters", str(n), None) for n in range(3)))
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_profiles(training_df, size=5, max_languages=2)
