"""A quality classifier that predicts grades by ordinal regression on hashed text features.

The features are normalized words, word shapes (``Aa,`` or ``A!!``), and whether a word repeats the
previous one. Each value is the square root of the feature's count divided by the text's word count.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from bindery.llm.arrays import (
    count_pairs,
    hash_strings,
    lengths_to_offsets,
    pack,
    unpack,
)
from bindery.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_ordinal,
    estimate_prior_scales,
)
from bindery.llm.texts import (
    Columns,
    normalize_words,
    apply_text_udf,
    split_on_whitespace,
)
from bindery.scratch import staged

_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)
_REPEAT_SLOT = 0


def train_quality_classifier(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 5_000_000,
    n_slots: int = 1 << 18,
    prior_scale: float = 2.0,
    seed: int = 0,
) -> OrdinalModel:
    """Train a classifier on ``(doc_id, grade)`` ratings. Grades may be any numeric values.

    The model is fitted on the driver, using a seeded random sample of at most ``max_examples``
    rated documents with at most ``max_features`` feature values in total. A lower ``prior_scale``
    regularizes the weights more strongly toward 0.

    Ratings are deduplicated. Those with a null or with no matching document are ignored.
    """

    def extract_packed_features(texts: pa.Array) -> Columns:
        rows = _extract_features(texts, n_slots)
        return {
            "slots": pack(rows.slots, rows.offsets),
            "values": pack(rows.values, rows.offsets),
        }

    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    sampled_ratings = (
        valid_ratings.join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "grade"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .groupBy("draw", "grade")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "features",
            apply_text_udf(extract_packed_features, "slots binary, values binary"),
        )
        .select("draw", "grade", "features.*")
    )
    with staged(examples, "examples") as staged_examples:
        running_total = (
            F.sum(length("values") / 4).over(Window.orderBy("draw")).alias("so_far")
        )
        within_budget = staged_examples.select("draw", running_total).where(
            col("so_far") <= max_features
        )
        sample = (
            staged_examples.join(broadcast(within_budget), "draw")
            .toArrow()
            .sort_by("draw")
        )
    slots, offsets = unpack(sample["slots"], np.int32)
    features = SparseRows(
        slots, unpack(sample["values"], np.float32)[0], offsets, n_slots
    )
    grades = sample["grade"].to_numpy()
    return fit_ordinal(
        features, grades, prior_scale * estimate_prior_scales(features, grades)
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Predict each text's ``expected_grade`` and ``tail_probability``, ``P(grade >= min_grade)``.

    A text is ``kept`` if that probability is at least ``min_probability``. Texts without words are
    scored from the thresholds alone and never kept. A model trained on a single grade predicts it
    for every text; a model trained on no examples returns nulls and keeps nothing.
    """

    def predict_batch(texts: pa.Array) -> Columns:
        features = _extract_features(texts, len(model.weights))
        expected_grades = tail_probs = np.full(len(texts), np.nan)
        if len(model.grades):
            probs = model.probabilities(features)
            expected_grades = probs @ model.grades
            tail_probs = np.minimum(probs @ (model.grades >= min_grade), 1)
        return {
            "expected_grade": pa.array(expected_grades, from_pandas=True),
            "tail_probability": pa.array(tail_probs, from_pandas=True),
            "kept": (tail_probs >= min_probability) & (np.diff(features.offsets) > 0),
        }

    prediction = apply_text_udf(
        predict_batch, "expected_grade double, tail_probability double, kept boolean"
    )
    return documents.select("doc_id", prediction.alias("graded")).select(
        "doc_id", "graded.*"
    )


def _extract_features(texts: pa.Array, n_slots: int) -> SparseRows:
    words = split_on_whitespace(texts)
    shapes = words.vocabulary
    for pattern, symbol in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    hashes = hash_strings(normalize_words(words.vocabulary)), ~hash_strings(shapes)
    slots = [
        (hash_values % np.uint64(n_slots)).astype(np.int32)[words.codes]
        for hash_values in hashes
    ]
    repeat_rows = words.owners[1:][
        (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    ]
    row_indices, slots, counts = count_pairs(
        np.concatenate([words.owners, words.owners, repeat_rows]),
        np.concatenate([*slots, np.full(len(repeat_rows), _REPEAT_SLOT, np.int32)]),
        n_slots,
    )
    values = np.sqrt(counts / words.counts[row_indices]).astype(np.float32)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return SparseRows(slots.astype(np.int32), values, offsets, n_slots)
