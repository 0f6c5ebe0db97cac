"""License detection with a positional index of rare words, using only DataFrame operations.

Each template is indexed by its highest-IDF words. When a document contains one of them, its
postings give candidate start positions. Each candidate is verified by matching the template's other
words at their relative offsets and checking its key phrases. Documents are never shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from bindery.llm.corpus import let, sanitized_text
from bindery.llm.license_templates import TEMPLATES, LicenseTemplate

# License names that are labelled on any mention, regardless of context.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WEIGHTED_TEMPLATES_SCHEMA = """array<struct<
    label: string, postings: array<struct<word: string, share: double>>, phrases: array<string>>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    license_names: Mapping[str, str] = LICENSE_NAMES,
    *,
    min_score: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Return each document's ``n_words``, license name ``mentions`` and license ``notices``.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII. A mention has a zero-based
    word offset ``start`` and a ``label``. A notice also has a ``score``: the fraction of the
    template's IDF weight, computed over ``documents``, matched within ``slack`` words of the
    expected position. A notice must reach ``min_score`` and contain all key phrases; one with
    inserted words may be reported at several offsets. Both lists are sorted, and are empty for
    null text.
    """
    if not 0 < min_score <= 1 or slack < 0:
        raise ValueError(
            "min_score must be above 0 and at most 1, and slack not negative."
        )
    # explode() stops the optimizer from inlining the tokenization at every use of the words column.
    tokenized = documents.select(
        "doc_id", explode(array(_extract_words())).alias("words")
    )
    weighted_templates = _compute_template_weights(templates, tokenized)
    index = _index_rare_words(weighted_templates, min_score)
    phrase_labels = {
        tuple(_split_words(name)): label for name, label in license_names.items()
    }
    anchor_words = sorted({*index, *(phrase[0] for phrase in phrase_labels)})

    words, positions = col("words"), col("places")
    anchor_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(anchor_words), pos))
    )
    return tokenized.withColumn("places", explode(array(anchor_positions))).select(
        "doc_id",
        size(words).cast("long").alias("n_words"),
        _find_mentions(words, positions, phrase_labels).alias("mentions"),
        _find_notices(
            words, positions, weighted_templates, index, min_score, slack
        ).alias("notices"),
    )


def _extract_words() -> Column:
    # The Kelvin sign is the only non-ASCII character that lowercases to pure ASCII.
    lowercased = lower(replace(sanitized_text(), lit("\N{KELVIN SIGN}"), lit("\ufffd")))
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD, text.lower())


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _compute_template_weights(
    templates: Sequence[LicenseTemplate], tokenized: DataFrame
) -> list[dict]:
    """Weight each template word by its IDF, normalized to sum to 1 per template."""
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    doc_terms = array_intersect("words", _typed_literal(vocabulary, "array<string>"))
    # Add an empty-string sentinel to every document to get the document count in the same pass.
    by_word = tokenized.select(
        explode(array_append(doc_terms, "")).alias("word")
    ).groupBy("word")
    doc_freq = defaultdict(int, by_word.count().collect())
    weighted_templates = []
    for template in templates:
        words = _split_words(template.text)
        idfs = [
            1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word])) for word in words
        ]
        postings = [
            {"word": word, "share": idf / sum(idfs)} for word, idf in zip(words, idfs)
        ]
        phrases = [
            f" {' '.join(_split_words(phrase))} " for phrase in template.key_phrases
        ]
        weighted_templates.append(
            {"label": template.label, "postings": postings, "phrases": phrases}
        )
    return weighted_templates


def _index_rare_words(
    weighted_templates: list[dict], min_score: float
) -> dict[str, list[dict]]:
    """Index each template by its rarest words until the remaining weight is below ``min_score``."""
    index = defaultdict(list)
    for template_idx, template in enumerate(weighted_templates):
        remaining_weight = 1.0
        for offset, posting in sorted(
            enumerate(template["postings"]), key=_descending_share_key
        ):
            if remaining_weight < min_score - 1e-9:
                break
            index[posting["word"]].append({"template": template_idx, "offset": offset})
            remaining_weight -= posting["share"]
    return index


def _descending_share_key(placed: tuple[int, dict]) -> tuple[float, int]:
    _, posting = placed
    return -posting["share"], -len(posting["word"])


def _find_mentions(
    words: Column, positions: Column, phrase_labels: dict[tuple[str, ...], str]
) -> Column:
    phrases = _typed_literal(
        [{"words": phrase, "label": label} for phrase, label in phrase_labels.items()],
        "array<struct<words: array<string>, label: string>>",
    )

    def find_mentions_at(start: Column) -> Column:
        matches = F.filter(
            phrases,
            lambda p: p["words"] == _slice_words(words, start, size(p["words"])),
        )
        labels = matches["label"]
        return transform(
            labels, lambda name: struct(start.alias("start"), name.alias("label"))
        )

    return flatten(transform(positions, find_mentions_at))


def _find_notices(
    words: Column,
    positions: Column,
    weighted_templates: list[dict],
    index: dict[str, list[dict]],
    min_score: float,
    slack: int,
) -> Column:
    templates = _typed_literal(weighted_templates, _WEIGHTED_TEMPLATES_SCHEMA)
    n_templates = max(len(weighted_templates), 1)
    postings = _typed_literal(
        index, "map<string, array<struct<template: long, offset: long>>>"
    )

    def find_alignments_at(pos: Column) -> Column:
        """Encode (start, template) candidates as integers for linear-time deduplication."""
        posting_list = try_element_at(postings, get(words, pos))
        return transform(
            posting_list, lambda p: (pos - p["offset"]) * n_templates + p["template"]
        )

    def score_alignment(alignment: Column) -> Column:
        start = floor(alignment / n_templates).cast("int")
        template = get(templates, pmod(alignment, lit(n_templates)).cast("int"))
        passage = _slice_words(
            words, start - slack, size(template["postings"]) + 2 * slack
        )
        score = let(
            passage,
            lambda passage_words: _score_passage(passage_words, template, slack),
        )
        clamped_start = greatest(start, lit(0))
        return struct(
            clamped_start.alias("start"),
            template.label.alias("label"),
            score.alias("score"),
        )

    alignments = array_distinct(
        flatten(array_compact(transform(positions, find_alignments_at)))
    )
    scored = transform(alignments, score_alignment)
    return sort_array(F.filter(scored, lambda notice: notice["score"] >= min_score))


def _score_passage(passage: Column, template: Column, slack: int) -> Column:
    """Return the template weight matched within ``slack``, or null if a key phrase is missing."""

    def score_posting(posting: Column, offset: Column) -> Column:
        window = F.slice(passage, offset + 1, 2 * slack + 1)
        return when(
            array_contains(window, posting["word"]), posting["share"]
        ).otherwise(0.0)

    text = concat(lit(" "), array_join(passage, " "), lit(" "))
    total = aggregate(
        transform(template["postings"], score_posting), lit(0.0), lambda acc, x: acc + x
    )
    return when(
        forall(template["phrases"], lambda p: text.contains(p)), F.round(total, 9)
    )


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    """Return ``length`` words from ``start``, null-padded. ``F.slice`` would copy all words."""
    return transform(sequence(start, start + length - 1), lambda pos: get(words, pos))
