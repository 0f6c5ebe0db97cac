"""Text quality filters based on repetition counts and divergence from language reference profiles.

Each text is represented by two histograms: character classes and a language's most common words.
Their Jensen-Shannon distances from that language's reference profile detect symbol noise, all-caps
text, tables and keyword lists without needing a separate rule for each.
"""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number

from bindery.llm.arrays import count_pairs
from bindery.llm.corpus import sanitized_text
from bindery.llm.texts import (
    Columns,
    EncodedWords,
    normalize_words,
    encode_characters,
    map_chunks,
    apply_text_udf,
    split_on_whitespace,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "markup",
    "other",
)

_MARKUP = "#*$%&|<>"
_CLASS_BY_CATEGORY = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}

_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, reference string,
    character_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet. Distances range from 0 (identical histograms) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.3


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's character class and common word distributions, with one bin for all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: pa.Array
    word_shares: np.ndarray


def learn_reference_profiles(
    documents: DataFrame,
    *,
    common_words: int = 16,
    min_words: int = 1000,
    max_languages: int = 500,
) -> list[ReferenceProfile]:
    """Build a reference profile for each ``lang`` from all of its texts.

    Character class proportions are averaged as square roots to limit the influence of a minority
    of low-quality texts. Word frequency ties are broken by code point. Rows with a null ``lang``
    are ignored, as are languages with fewer than ``min_words`` words, whose profiles would overfit
    their few texts. Profiles are shipped to every task, so a ``ValueError`` is raised if the
    collected statistics exceed the row limit for ``max_languages`` full profiles.
    """
    labelled_df = documents.where(isnotnull("lang")).select("lang", sanitized_text())
    stats_df = map_chunks(
        labelled_df,
        _aggregate_language_stats,
        "lang string, kind string, item string, n double",
    )
    rank = row_number().over(
        Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
    )
    max_per_kind = max(common_words, len(CHARACTER_CLASSES))
    max_rows = max_languages * (max_per_kind + len(CHARACTER_CLASSES) + 1)
    top_stats = (
        stats_df.groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(col("rank") <= max_per_kind)
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(top_stats) > max_rows:
        raise ValueError(f"The column lang holds more than {max_languages} languages.")
    references = []
    for lang, rows in top_stats.to_pandas().sort_values("rank").groupby("lang"):
        lang_stats = rows.set_index(["kind", "item"])["n"]
        n_words = lang_stats["total"].sum()
        if n_words >= max(min_words, 1):
            class_weights = lang_stats["class"][list(CHARACTER_CLASSES)].to_numpy() ** 2
            common_counts = lang_stats["word"].head(common_words)
            word_shares = (
                np.append(common_counts, n_words - common_counts.sum()) / n_words
            )
            words = pa.array(common_counts.index, pa.string())
            references.append(
                ReferenceProfile(
                    lang, class_weights / class_weights.sum(), words, word_shares
                )
            )
    return references


def assess_quality(
    documents: DataFrame,
    references: list[ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's counts, distances, ``kept`` flag and rejection ``reason``, if any.

    Words are split on ASCII whitespace. ``n_symbols`` counts the characters ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. ``base_failed`` is true if a text is too short
    (including null and empty texts) or too repetitive. A value equal to its threshold passes.

    Each text is compared with the nearest ``reference`` (the first one on ties), so an incorrect or
    missing ``lang`` does not affect the result. Distances are corrected for the sampling noise
    expected at the text's length. Without references, distances are null and only the count-based
    rules apply.
    """
    assessment = _build_assessment_column(references, thresholds).alias("verdict")
    return documents.select("doc_id", assessment).select("doc_id", "verdict.*")


def drop_low_quality(
    documents: DataFrame,
    references: list[ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``."""
    return documents.where(_build_assessment_column(references, thresholds)["kept"])


def debiased_js_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the bias-corrected Jensen-Shannon distance of each row of ``counts`` from ``expected``.

    A sample of ``n`` draws from the reference distribution over ``k`` bins has an expected
    divergence of about ``(k - 1) / 8n`` nats, which is subtracted as sampling noise.
    """
    n = np.maximum(counts.sum(axis=1), 1)
    observed = counts / n[:, None]
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.sqrt(
        np.maximum(divergence - (len(expected) - 1) / (8 * n), 0) / np.log(2)
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -np.sum(probs * np.log(np.where(probs > 0, probs, 1)), axis=-1)


def _aggregate_language_stats(portion: pa.RecordBatch) -> Columns:
    """Sum word counts, square roots of character class proportions and word totals by language."""
    languages = portion["lang"].dictionary_encode()
    text_lang_ids = languages.indices.to_numpy()
    n_languages = len(languages.dictionary)
    words = split_on_whitespace(portion["text"])
    normalized = normalize_words(words.vocabulary).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[words.codes]
    lang_ids, items, counts = count_pairs(
        text_lang_ids[words.owners], word_ids, len(normalized.dictionary)
    )
    parts = [
        (lang_ids, "word", normalized.dictionary.take(items).cast(pa.string()), counts)
    ]

    class_counts = _count_character_classes(portion["text"])
    sqrt_shares = np.sqrt(
        class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    )
    class_stats = [
        ("class", name, column)
        for name, column in zip(CHARACTER_CLASSES, sqrt_shares.T)
    ]
    for kind, item, values in [*class_stats, ("total", "words", words.counts)]:
        sums = np.bincount(text_lang_ids, values, n_languages)
        parts.append((np.arange(n_languages), kind, pa.repeat(item, n_languages), sums))
    lang_ids, kinds, items, totals = zip(*parts)
    return {
        "lang": languages.dictionary.take(np.concatenate(lang_ids)),
        "kind": pa.concat_arrays(
            [pa.repeat(kind, len(part)) for kind, part in zip(kinds, items)]
        ),
        "item": pa.concat_arrays(items),
        "n": np.concatenate(totals),
    }


def _build_assessment_column(
    references: list[ReferenceProfile], thresholds: QualityThresholds
) -> Column:
    return apply_text_udf(
        lambda texts: _assess_texts(texts, references, thresholds), _ASSESSMENT_SCHEMA
    )


def _assess_texts(
    texts: pa.Array, references: list[ReferenceProfile], thresholds: QualityThresholds
) -> Columns:
    words = split_on_whitespace(texts)
    class_counts = _count_character_classes(texts)
    repeat_counts = _count_repeated_words(words)
    nearest_langs, character_distances, word_distances = _find_nearest_references(
        words, class_counts, references
    )
    failures = {
        "short": words.counts < thresholds.min_words,
        "repetitive": 100 * repeat_counts
        > thresholds.max_repeat_percent * words.counts,
        "characters": character_distances > thresholds.max_character_distance,
        "words": word_distances > thresholds.max_word_distance,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("markup")],
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": repeat_counts,
        "base_failed": failures["short"] | failures["repetitive"],
        "kept": reasons == "",
        "reason": pa.array(reasons, mask=reasons == ""),
        "reference": nearest_langs,
        "character_distance": pa.array(character_distances, from_pandas=True),
        "word_distance": pa.array(word_distances, from_pandas=True),
    }


def _find_nearest_references(
    words: EncodedWords, class_counts: np.ndarray, references: list[ReferenceProfile]
) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    """Return each text's nearest language by summed character and word distance, and both distances."""
    if not references:
        return [None] * len(class_counts), *np.full((2, len(class_counts)), np.nan)
    common_words = pa.concat_arrays(
        [reference.common_words for reference in references]
    ).unique()
    word_ids = (
        pc.index_in(normalize_words(words.vocabulary), common_words)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    text_ids, word_ids, counts = count_pairs(
        words.owners[word_ids >= 0], word_ids[word_ids >= 0], len(common_words)
    )
    distances = np.empty((len(references), 2, len(class_counts)))
    for distance, reference in zip(distances, references):
        bins = (
            pc.index_in(common_words, reference.common_words)
            .fill_null(-1)
            .to_numpy()[word_ids]
        )
        histograms = np.zeros((len(class_counts), len(reference.word_shares)), np.int64)
        histograms[text_ids, bins] = counts
        histograms[:, -1] = words.counts - histograms[:, :-1].sum(axis=1)
        distance[0] = debiased_js_distance(class_counts, reference.class_shares)
        distance[1] = debiased_js_distance(histograms, reference.word_shares)
    nearest = distances.sum(axis=1).argmin(axis=0)
    return [references[i].lang for i in nearest], *distances[
        nearest, :, np.arange(len(class_counts))
    ].T


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    alphabet, indexes, offsets = encode_characters(texts)
    class_ids = np.array(
        [CHARACTER_CLASSES.index(_classify_character(c)) for c in alphabet], np.uint8
    )[indexes]
    n_classes = len(CHARACTER_CLASSES)
    return np.array(
        [
            np.bincount(class_ids[start:end], minlength=n_classes)
            for start, end in pairwise(offsets)
        ]
    )


def _classify_character(character: str) -> str:
    if character in _MARKUP:
        return "markup"
    if character.isspace():
        return "space"
    if character.isupper():
        return "capital"
    return _CLASS_BY_CATEGORY.get(unicodedata.category(character)[0], "other")


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    # Factorize after each word to keep the n-gram IDs collision-free without overflowing 64 bits.
    ngram_ids = words.owners[starts]
    for offset in range(3):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return words.sum_by_text(is_repeated)


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines_by_text.flatten()), "")
    lines = lines_by_text.flatten().filter(is_non_blank).dictionary_encode()
    text_ids = lines_by_text.value_parent_indices().filter(is_non_blank).to_numpy()
    text_ids, _, counts = count_pairs(
        text_ids, lines.indices.to_numpy(), len(lines.dictionary)
    )
    return np.bincount(text_ids, counts - 1, len(texts)).astype(np.int64)
