"""Test the ordinal model against known parameters, and its predictions against held-out labels."""

from statistics import fmean

import numpy as np
import pytest

from bindery.llm.ordinal import SparseRows, fit_ordinal, estimate_prior_scales
from bindery.llm.quality_classifier import grade_documents, train_quality_classifier
from bindery.llm.queries import quality_grades
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, stored

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_true_weights_and_thresholds():
    rng, n = np.random.default_rng(0), 20_000
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.5, 0.0, 0.5, 2.0])
    dense_features = rng.normal(size=(n, 3))
    grades = np.searchsorted(
        thresholds, dense_features @ weights + rng.logistic(size=n)
    )
    features = SparseRows(
        np.tile(np.arange(3), n), dense_features.ravel(), np.arange(n + 1) * 3, 3
    )
    assert (estimate_prior_scales(features, grades) > 0).tolist() == [True, True, False]
    model = fit_ordinal(features, grades, np.full(3, 10.0))
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)
    probabilities = model.probabilities(features)
    assert probabilities.min() >= 0
    assert probabilities.mean(axis=0) == pytest.approx(
        np.bincount(grades) / n, abs=0.01
    )


def test_expected_grades_use_rating_scale(frame, texts):
    keywords = {1: "spam", 3: "plain", 5: "splendid"}
    grades = [list(keywords)[n % 3] for n in range(93)]
    doc_texts = [
        f"{keywords[g]}, {generate_text(30, n)} {keywords[g].title()}"
        for n, g in enumerate(grades)
    ]
    corpus = texts(*doc_texts)
    ratings_df = frame(
        RATINGS_SCHEMA, *enumerate(grades[:90]), (0, 1), (None, 1), (90, None), (500, 9)
    )
    graded_df = grade_documents(
        corpus, train_quality_classifier(corpus, ratings_df), min_grade=3
    )
    unrated_rows = graded_df.filter("doc_id >= 90").orderBy("doc_id").collect()
    assert [row.expected_grade for row in unrated_rows] == pytest.approx(
        [1, 3, 5], abs=0.5
    )
    assert [row.kept for row in unrated_rows] == [False, True, True]


def test_single_grade_model_is_constant_and_empty_model_keeps_nothing(frame, texts):
    corpus = texts("some words", None)
    single_grade_model = train_quality_classifier(corpus, frame(RATINGS_SCHEMA, (0, 4)))
    expected = [(0, 4.0, 1.0, True), (1, 4.0, 1.0, False)]
    assert_rows_equal(
        grade_documents(corpus, single_grade_model, min_grade=4), expected
    )
    empty_model = train_quality_classifier(corpus, frame(RATINGS_SCHEMA))
    expected = [(0, None, None, False), (1, None, None, False)]
    assert_rows_equal(grade_documents(corpus, empty_model, min_grade=4), expected)


@pytest.mark.parametrize("bound", [{"max_examples": 3}, {"max_features": 7}])
def test_training_sample_respects_size_limits(frame, texts, bound):
    corpus = texts(*"abcdefgh")
    ratings_df = frame(RATINGS_SCHEMA, *((n, n) for n in range(8)))
    assert len(train_quality_classifier(corpus, ratings_df, **bound).grades) == 3


def test_rejects_toxic_and_junk_and_keeps_clean_held_out_documents(spark, data_root):
    labels = stored(data_root / "sf0.1", "labels")
    kept_flags = {"toxic": [], "junk": [], "clean": []}
    for row in (
        quality_grades(spark, str(data_root / "sf0.1")).filter("held_out").collect()
    ):
        if label := labels.get(row.doc_id):
            category = (
                "toxic" if label["toxic"] else "clean" if label["quality"] else "junk"
            )
            kept_flags[category].append(row.kept)
    assert fmean(kept_flags["clean"]) > 0.98
    assert fmean(kept_flags["junk"]) < 0.1 and fmean(kept_flags["toxic"]) < 0.1
