"""Test secret spans against Python regular expressions and brute-force entropy calculations.

All keys, tokens and passwords here are made up for the tests.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from bindery.llm.queries import secret_spans
from bindery.llm.secret_scans import ENTROPY_RULES, max_window_entropy, scan_secrets
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, stored

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def known_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(report_df):
    return [
        list(map(tuple, row.spans)) for row in report_df.orderBy("doc_id").collect()
    ]


def test_counts_and_digests_match_python_regex(spark, corpus_dir):
    expected = []
    for doc_id, row in stored(corpus_dir).items():
        spans = known_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows_equal(secret_spans(spark, corpus_dir).drop("spans"), expected)


def test_offsets_match_python_regex_with_overlapping_and_failed_matches(texts):
    rng = random.Random(4)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "0A1B2C",
        "0f" * 8,
        "📚",
        "\n",
    ]
    doc_texts = ["".join(rng.choices(parts, k=80)) for _ in range(100)]
    assert collect_spans(scan_secrets(texts(*doc_texts), classes=())) == list(
        map(known_spans, doc_texts)
    )


@pytest.mark.parametrize("characters", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_sliding_window_entropy_matches_brute_force(texts, characters):
    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(5)
    runs = [
        "".join(rng.choices(characters.alphabet[:n], k=19 + 3 * n))
        for n in range(1, 64, 4)
    ]
    expected = [
        max(entropy(run[i : i + 20]) for i in range(len(run) - 19)) for run in runs
    ]
    entropy_df = texts(*runs).select(
        "doc_id", max_window_entropy(col("text"), characters)
    )
    assert_rows_equal(entropy_df, enumerate(expected))

    threshold = characters.min_bits
    meets_threshold = (
        max_window_entropy(col("text"), characters, threshold) >= threshold
    )
    assert_rows_equal(
        texts(*runs).select("doc_id", meets_threshold),
        enumerate(e >= threshold for e in expected),
    )


def test_detects_random_keys_inside_low_entropy_runs(texts):
    rng = random.Random(6)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    actual = collect_spans(
        scan_secrets(texts(*(f"é {'A' * 200}{key} z" for key in keys)))
    )
    assert fmean(("entropy_base64", 2, 234) in spans for spans in actual) > 0.97


def test_allow_list_exempts_names_ids_and_placeholders(texts):
    non_secrets = [
        "quickBrownFoxJumpsOverLazyDog",
        "src/main/Jackdaws_love-my/BIG_SPHINX/quartz2024",
        "f81d4fae-7dec-41c0-a765-92b3c91e6bf6",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU",
        "wJalrXUtnFEMI7K7MDENG9bPxRfiCYEXAMPLEKEY",
        "31415926535897932384626433832795028841971693993751"[:30],
        string.ascii_letters + string.digits,
    ]
    assert not any(
        collect_spans(scan_secrets(texts(*non_secrets, generate_text(2000, 1))))
    )
    assert all(
        collect_spans(
            scan_secrets(texts(*non_secrets[:2], *non_secrets[3:]), allow_list=())
        )
    )


def test_reports_every_span_in_text_containing_only_secrets(texts):
    (spans,) = collect_spans(scan_secrets(texts("token=password " * 30_000)))
    assert spans == [("assign", 15 * n, 15 * n + 14) for n in range(30_000)]
