"""Secret detection with regex patterns and sliding-window entropy, using only DataFrame operations.

Each text is scanned within its row, so there is no shuffle. The cost is roughly linear in the text
length, regardless of how many secrets it contains.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from bindery.llm.corpus import let, sanitized_text


@dataclass(frozen=True)
class PatternRule:
    """Flags leftmost regex matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of ``alphabet`` where any ``window`` has at least ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{12,}"),
    PatternRule("hex", "[0-9a-f]{32,}"),
)

# Smallest alphabet first. A random 20-character string has about 3.4 (hex) or 4.0 (base64) bits of
# entropy per character.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 20, 3.0),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# High-entropy false positives: identifiers and paths made of words and numbers, UUIDs, content
# digests, documentation placeholders, and sequential characters.
ALLOW_LIST = (
    r"^(?:(?:(?:[A-Z]?[a-z]++)++|[A-Z]*+)[0-9]*+(?:[/_+-]|$))++$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678",
)

# Sums of c * log2(c) use fixed point so that sliding the window accumulates no rounding error.
_FIXED_POINT_UNIT = 2.0**-40


def scan_secrets(
    documents: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    classes: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each text's secret ``spans``, each with a ``kind``, ``start`` and exclusive ``end``.

    Positions are zero-based code point offsets. Spans are sorted by start, then by rule order, and
    a null text has none. An entropy span covers the whole run of its rule's alphabet. It is
    suppressed if an earlier alphabet in ``classes`` contains all of its characters or if it
    contains a match of an ``allow_list`` pattern. Matches of ``pattern_rules`` are never
    suppressed. The output does not include the secret values.
    """
    text = col("text")
    rule_matches = []
    exclusions = list(allow_list)
    for pattern_rule in pattern_rules:
        rule_matches.append(_find_pattern_secrets(text, pattern_rule))
    for entropy_rule in classes:
        rule_matches.append(
            _find_entropy_secrets(text, entropy_rule, tuple(exclusions))
        )
        exclusions.append(f"^[{re.escape(entropy_rule.alphabet)}]++$")
    kinds = [rule.kind for rule in (*pattern_rules, *classes)]
    rule_spans = [
        _matches_to_spans(matches, i) for i, matches in enumerate(rule_matches)
    ]
    spans = transform(
        sort_array(concat(*rule_spans)),
        lambda span: struct(
            get(lit(kinds), span["rule"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return documents.select("doc_id", sanitized_text()).select(
        "doc_id", spans.alias("spans")
    )


def max_window_entropy(
    candidate: Column, rule: EntropyRule, early_stop_bits: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any window in ``candidate``.

    ``candidate`` must be a run of the rule's alphabet. A window's entropy is
    ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Each step adds one character,
    removes one, and updates the sum for only those two counts. The scan stops at the first window
    that reaches ``early_stop_bits``, which keeps long encoded blobs cheap.
    """
    window = rule.window
    terms = lit(
        [
            round(c * math.log2(c) / _FIXED_POINT_UNIT) if c else 0
            for c in range(window + 2)
        ]
    )
    initial = struct(
        array_repeat(lit(0), len(rule.alphabet)).alias("counts"),
        lit(0).cast("long").alias("total"),
        lit(None).cast("long").alias("least"),
    )

    def max_entropy(state: Column) -> Column:
        return math.log2(window) - state["least"] * _FIXED_POINT_UNIT / window

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = get(state["counts"], symbol)
        counts = transform(
            state["counts"], lambda c, s: when(s == symbol, c + delta).otherwise(c)
        )
        total = state["total"] + get(terms, count + delta) - get(terms, count)
        return struct(
            counts.alias("counts"), total.alias("total"), state["least"].alias("least")
        )

    def scan(symbols: Column) -> Column:
        def slide(state: Column, index: Column) -> Column:
            def close_window(expanded: Column) -> Column:
                with_min = expanded.withField(
                    "least", least(expanded["least"], expanded["total"])
                )
                trimmed = update_count(with_min, get(symbols, index - window + 1), -1)
                return when(index >= window - 1, trimmed).otherwise(expanded)

            next_state = let(update_count(state, get(symbols, index), 1), close_window)
            return when(max_entropy(state) >= early_stop_bits, state).otherwise(
                next_state
            )

        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial, slide, max_entropy
        )

    alphabet = lit(rule.alphabet)
    return let(
        transform(split(candidate, ""), lambda c: position(c, alphabet) - 1), scan
    )


def _find_pattern_secrets(text: Column, rule: PatternRule) -> Column:
    def is_long_enough(match: Column) -> Column:
        value = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(value) >= rule.min_length

    return F.filter(_find_matches(text, rule.pattern), is_long_enough)


def _find_entropy_secrets(
    text: Column, rule: EntropyRule, exclusions: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        threshold = rule.min_bits - 1e-9
        condition = max_window_entropy(match["value"], rule, threshold) >= threshold
        for pattern in exclusions:
            condition = ~match["value"].rlike(pattern) & condition
        return condition

    run_pattern = f"[{re.escape(rule.alphabet)}]{{{rule.window},}}"
    return F.filter(_find_matches(text, run_pattern), is_secret)


def _matches_to_spans(matches: Column, rule_index: int) -> Column:
    def to_span(match: Column) -> Column:
        start = match["end"] - length(match["value"])
        return struct(
            start.alias("start"),
            lit(rule_index).alias("rule"),
            match["end"].alias("end"),
        )

    return transform(matches, to_span)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each leftmost match's ``value`` and ``end``, a prefix sum of gap and match lengths."""

    def with_end_offsets(values: Column) -> Column:
        gaps = when(size(values) > 0, F.slice(split(text, pattern), 1, size(values)))
        gaps_or_empty = coalesce(gaps, array())
        strides = zip_with(
            gaps_or_empty, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(
            values,
            _prefix_sums(strides),
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_end_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending one by one would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    exponents = sequence(lit(0), floor(log2(size(values) + 1)))
    return aggregate(exponents, values, add_shifted)
