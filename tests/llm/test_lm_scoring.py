"""Test lattice likelihoods against brute-force segmentation, and the baseline against SQL."""

import math
import struct
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from bindery.llm.lattice import Lattice
from bindery.llm.lm_scoring import (
    Vocabulary,
    get_most_frequent_words,
    read_vocabulary,
    score_documents,
)
from bindery.llm.queries import SUBWORD_MODEL, text_likelihoods
from bindery.llm.stages import resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_leading_columns_match_sql,
    get_fold,
    generate_text,
    stored,
)

PIECES = [
    b"",
    *(bytes([b]) for b in range(256)),
    *" a,ab, ab,bab,abab,é".encode().split(b","),
]
PRIOR = np.arange(1, len(PIECES) + 1) / sum(range(len(PIECES) + 1))


def iter_segmentations(remaining: bytes):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if piece and remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in iter_segmentations(remaining[len(piece) :])
            )


def marginal_probability(word: str, probabilities: np.ndarray) -> float:
    return sum(
        probabilities[path].prod() for path in iter_segmentations(f" {word}".encode())
    )


def expected_uses(words: list[str], probabilities: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(PIECES))
    for word in words:
        for path in iter_segmentations(f" {word}".encode()):
            np.add.at(
                counts,
                path,
                probabilities[path].prod() / marginal_probability(word, probabilities),
            )
    return counts


def test_lattice_marginalizes_over_all_segmentations():
    words = ["ababab", "b", "é📚a", "\x00ab"]
    lattice = Lattice(PIECES)
    log_likelihoods = lattice.log_likelihoods(pa.array(words), np.log(PRIOR))
    assert log_likelihoods == pytest.approx(
        [math.log(marginal_probability(word, PRIOR)) for word in words]
    )
    counts = lattice.expected_uses(
        pa.array(words), np.array([2, 1, 1, 1]), np.log(PRIOR)
    )
    assert counts == pytest.approx(expected_uses([words[0], *words], PRIOR))


def test_very_long_word_does_not_underflow():
    (actual,) = Lattice(PIECES).log_likelihoods(
        pa.array(["z" * 200_000]), np.log(PRIOR)
    )
    space_log_prob, z_log_prob = (
        math.log(PRIOR[PIECES.index(piece)]) for piece in (b" ", b"z")
    )
    assert actual == pytest.approx(space_log_prob + 200_000 * z_log_prob)


@pytest.mark.parametrize("resident_words", [0, 1, 100])
def test_scores_match_brute_force_for_any_resident_word_limit(texts, resident_words):
    probabilities = PRIOR
    for _ in range(2):
        counts = expected_uses(["abab", "ab", "ab", "é"], probabilities) + 5 * PRIOR
        counts[0] += 2
        probabilities = counts / counts.sum()
    doc_texts = ["ABAB ab\tab é", None, "ab unseen unseen", " "]
    doc_words = [(text or "").lower().split() for text in doc_texts]
    products = [
        math.prod(marginal_probability(word, probabilities) for word in words)
        for words in doc_words
    ]
    scored_df = score_documents(
        texts(*doc_texts),
        Vocabulary(PIECES, PRIOR),
        learn_from=when(col("doc_id") < 2, True),
        prior_pieces=5,
        resident_words=resident_words,
    )
    expected = enumerate(math.log10(product * probabilities[0]) for product in products)
    assert_rows_equal(scored_df.select("doc_id", "score"), expected)


def test_most_frequent_words_excludes_words_too_rare_for_their_length(frame):
    footer, blob = "f" * 200, "b" * 64_000
    counts = [("the", 9000), (footer, 8000), (blob, 20_000), ("mill", 40), ("once", 1)]
    frequent_words = get_most_frequent_words(
        frame("word string, n long", *counts), limit=10
    )
    assert sorted(frequent_words["word"].to_pylist()) == [footer, "mill", "the"]


def test_segmentations_are_weighted_by_unigram_model_scores(texts, tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        """Serialize one model file piece as protobuf. Type 2 is the unknown piece."""
        encoded = piece.encode()
        payload = (
            bytes([0x0A, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(payload)]) + payload

    # Synthetic vocabulary. Its rarest piece makes the byte fallback probabilities negligible.
    probabilities = {"▁": 0.1, "a": 0.2, "b": 0.15, "▁a": 0.25, "ab": 0.3, "z": 1e-12}
    entries = [
        serialize_piece(piece, math.log(probability))
        for piece, probability in probabilities.items()
    ]
    (tmp_path / "unigram.model").write_bytes(
        b"".join([serialize_piece("<unk>", 0, piece_type=2), *entries])
    )
    vocabulary = read_vocabulary(str(tmp_path / "unigram.model"))
    scored_df = score_documents(texts("ab"), vocabulary, learn_from=lit(True), passes=0)
    word_probability = 0.1 * 0.2 * 0.15 + 0.25 * 0.15 + 0.1 * 0.3
    assert scored_df.first().score == pytest.approx(
        math.log10(word_probability * 1e-12)
    )


def test_baseline_matches_reference_sql(spark, corpus_dir):
    doc_ids = list(stored(corpus_dir))
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [get_fold(doc_id, 7) == 2 for doc_id in doc_ids],
        }
    )
    scored_df = text_likelihoods(spark, corpus_dir)
    assert_leading_columns_match_sql(
        scored_df, "word_baseline", corpus_dir, folds=folds
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_training_improves_held_out_prose_scores_more_than_reversed_text(texts):
    doc_texts = [generate_text(200, seed) for seed in range(40)]
    vocabulary = read_vocabulary(resolve_tokenizer_path(SUBWORD_MODEL))
    assert vocabulary.probabilities.sum() == pytest.approx(1)

    def compute_mean_scores(passes):
        corpus = texts(*doc_texts, *(text[::-1] for text in doc_texts))
        is_train = col("doc_id") < 30
        scored_df = score_documents(
            corpus, vocabulary, learn_from=is_train, passes=passes
        )
        scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
        return fmean(scores[30:40]), fmean(scores[70:])

    (prose_before, reversed_before), (prose_after, reversed_after) = (
        compute_mean_scores(0),
        compute_mean_scores(2),
    )
    assert prose_after > prose_before
    assert prose_after - reversed_after > prose_before - reversed_before > 0
