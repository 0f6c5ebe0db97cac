"""Language identification using rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994. N-grams of one to three characters
are extracted from lowercased, space-padded words. A word is a run of Unicode letters and marks.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number

from bindery.llm.arrays import offsets_to_row_indices
from bindery.llm.corpus import sanitized_text
from bindery.llm.texts import Columns, encode_characters, map_chunks, apply_text_udf

UNDETERMINED = "und"

# Limits a chunk to 512 texts, so a text index and three Unicode letter indices fit in 63 bits.
_CHUNK_BYTES = 256 << 10

_BITS_PER_CODE_POINT = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language.

    ``ranks[l, g]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if not in that profile.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def learn_profiles(
    documents: DataFrame, *, size: int = 1000, max_languages: int = 500
) -> LanguageProfiles:
    """Build a profile per ``lang`` by ranking n-grams by frequency, breaking ties by code point.

    Rows with a null ``lang`` or no letters are ignored. Profiles are sent to every task, so a
    ``ValueError`` is raised if they exceed ``size * max_languages`` entries in total.
    """
    labelled = documents.filter(isnotnull("lang")).select("lang", sanitized_text())
    counts = map_chunks(
        labelled,
        _count_ngrams_by_language,
        "lang string, gram long, n long",
        portion_bytes=_CHUNK_BYTES,
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    top_ngrams = (
        ranked.filter(col("rank") <= size).limit(size * max_languages + 1).toArrow()
    )
    if len(top_ngrams) > size * max_languages:
        raise ValueError(f"The column lang holds more than {max_languages} languages.")
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams)), -1, np.min_scalar_type(-size))
    ranks[language_idx, ngram_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, *, document_grams: int = 300
) -> DataFrame:
    """Predict each document's language from the profile nearest to its most frequent n-grams.

    An n-gram's out-of-place penalty is its rank difference between document and profile, or the
    profile size if it is not in the profile. ``distance`` is the mean penalty normalized by profile
    size. ``score`` is the relative margin over the runner-up, from 0 (a tie, broken by language
    name) to 1. ``lang_pred`` is 'und', with score 0 and distance 1, if the text is null or has no
    letters, or if ``profiles`` has no languages.
    """
    prediction = apply_text_udf(
        lambda texts: _find_nearest_profiles(texts, profiles, document_grams),
        "lang_pred string, score double, distance double",
        _CHUNK_BYTES,
    )
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def _count_ngrams_by_language(portion: pa.RecordBatch) -> Columns:
    languages = portion["lang"].dictionary_encode()
    language_idx, ngrams, counts = _count_ngrams(
        portion["text"], languages.indices.to_numpy()
    )
    return {
        "lang": languages.dictionary.take(language_idx),
        "gram": ngrams,
        "n": counts,
    }


def _find_nearest_profiles(
    texts: pa.Array, profiles: LanguageProfiles, document_grams: int
) -> Columns:
    doc_idx, ngrams, ranks = _get_top_ngrams(texts, document_grams)
    ngrams_per_doc = np.bincount(doc_idx, minlength=len(texts))
    ngram_idx = pc.index_in(ngrams, pa.array(profiles.grams)).fill_null(-1).to_numpy()
    doc_idx, ranks, ngram_idx = (
        column[ngram_idx >= 0] for column in (doc_idx, ranks, ngram_idx)
    )

    # Two sentinel rows at the maximum distance ensure that a best and second best always exist.
    distances = np.ones((len(profiles.languages) + 2, len(texts)))
    for distance, profile in zip(distances, profiles.ranks):
        lang_ranks = profile[ngram_idx]
        similarity = np.maximum(profiles.size - np.abs(ranks - lang_ranks), 0) * (
            lang_ranks >= 0
        )
        distance -= np.bincount(doc_idx, similarity, len(texts)) / np.maximum(
            ngrams_per_doc * profiles.size, 1
        )
    best, second = np.sort(distances, axis=0)[:2]
    language_idx = np.where(
        ngrams_per_doc > 0, distances.argmin(axis=0), len(profiles.languages)
    )
    return {
        "lang_pred": pa.array([*profiles.languages, UNDETERMINED]).take(language_idx),
        "score": np.divide(
            second - best, second, out=np.zeros(len(texts)), where=second > 0
        ),
        "distance": best,
    }


def _get_top_ngrams(
    texts: pa.Array, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document indices, n-gram IDs and ranks for each text's top ``limit`` n-grams."""
    doc_idx, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((doc_idx << 32) - counts, kind="stable")
    ranks = (
        np.arange(len(doc_idx))
        - np.searchsorted(doc_idx, np.arange(len(texts)))[doc_idx]
    )
    top_mask = ranks < limit
    return doc_idx[top_mask], ngrams[order[top_mask]], ranks[top_mask]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group IDs, n-gram IDs and counts per group of texts, sorted by group and n-gram.

    An n-gram ID packs its code points from the most significant bits, so IDs sort
    lexicographically.
    """
    code_points, symbols, doc_idx = _encode_symbols(texts)
    bits, space_id = len(code_points).bit_length(), 1
    keys = group_ids.astype(np.int64)[doc_idx[:-2]]
    for next_symbols in (symbols[:-2], symbols[1:-1], symbols[2:]):
        keys = keys << bits | next_symbols
    keys, counts = np.unique(keys, return_counts=True)

    # Unigrams and bigrams are prefixes of the sorted trigrams, so counting them needs no re-sort.
    ngram_counts = [(keys, counts)]
    for shift in (bits, 2 * bits):
        starts = np.flatnonzero(np.diff(keys >> shift, prepend=-1))
        ngram_counts.append(
            (keys[starts] >> shift << shift, np.add.reduceat(counts, starts))
        )
    keys, counts = map(np.concatenate, zip(*ngram_counts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]

    first, second, third = (keys >> pos * bits & (1 << bits) - 1 for pos in (2, 1, 0))
    within_word = (second > space_id) | (first > space_id) & (third == 0)
    ngrams = (
        code_points[first] << _BITS_PER_CODE_POINT | code_points[second]
    ) << _BITS_PER_CODE_POINT
    return (
        keys[within_word] >> 3 * bits,
        (ngrams | code_points[third])[within_word],
        counts[within_word],
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode characters as symbol IDs in code point order. 0 is padding, 1 is any word separator.

    Returns the code point of each ID, plus the symbol ID and document index of each character.
    """
    normalized = pc.if_else(
        pc.match_substring_regex(texts, r"\p{L}"), pc.utf8_lower(texts), ""
    )
    padded = pc.binary_join_element_wise(" ", normalized.cast(pa.string()), "  ", "")
    alphabet, char_idx, offsets = encode_characters(padded)
    alphabet_code_points = [
        ord(c if unicodedata.category(c)[0] in "LM" else " ") for c in alphabet
    ]
    code_points, symbol_ids = np.unique([0, *alphabet_code_points], return_inverse=True)
    return code_points, symbol_ids[1:][char_idx], offsets_to_row_indices(offsets)
