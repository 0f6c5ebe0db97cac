"""Transliteration of text from any script to Latin.

Spark bundles ICU but exposes no transliteration function. The input's distinct characters, whose
number is bounded by Unicode, are transliterated once on the driver and substituted on executors.
Chinese characters get their Mandarin reading, even in Japanese text.
"""

import json
import re
import unicodedata
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    crc32,
    explode,
    from_json,
    get,
    lit,
    regexp_extract_all,
    transform,
    try_element_at,
)

# BGN gives Cyrillic its usual English spelling ('zh', not 'z'), but maps a lone 'е' to 'ye'.
_ICU_RULES = "::NFKC; е > e; ::Russian-Latin/BGN; ::Any-Latin; ::Latin-ASCII;"

# One transliteration unit: a kana with an optional leading sokuon and trailing small kana, a
# Devanagari consonant with its vowel sign, or any other single non-ASCII character.
_TRANSLITERATION_UNIT_PATTERN = (
    r"[っッ]?[ぁ-ゖァ-ヺ][\u3099\u309a]?[ぁぃぅぇぉゃゅょァィゥェォャュョ]?"
    r"|[क-ह][\u093e-\u094d]?"
    r"|[^\x00-\x7f]"
)

# Spark map lookups are linear scans, so the mapping is hashed into this many small maps.
_NUM_LOOKUP_MAPS = 512


def romanize(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Transliterate ``column`` to ASCII as ``output_column``. Unmapped symbols become spaces."""
    units = df.select(
        explode(regexp_extract_all(column, lit(_TRANSLITERATION_UNIT_PATTERN), 0))
    ).distinct()
    replacements = _transliterate_units(
        df.sparkSession, [unit for (unit,) in units.collect()]
    )
    buckets = [{} for _ in range(_NUM_LOOKUP_MAPS)]
    for unit, replacement in replacements.items():
        buckets[zlib.crc32(unit.encode()) % _NUM_LOOKUP_MAPS][unit] = replacement
    maps = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")

    def transliterate_token(token: Column) -> Column:
        bucket = get(maps, (crc32(token) % _NUM_LOOKUP_MAPS).cast("int"))
        return coalesce(try_element_at(bucket, token), token)

    tokens = regexp_extract_all(
        column, lit(rf"{_TRANSLITERATION_UNIT_PATTERN}|[\x00-\x7f]++"), 0
    )
    return df.withColumn(
        output_column, array_join(transform(tokens, transliterate_token), "")
    )


def _transliterate_units(spark: SparkSession, units: list[str]) -> dict[str, str]:
    icu = spark._jvm.com.ibm.icu.text.Transliterator
    romanized = icu.createFromRules("Any-Slug", _ICU_RULES, icu.FORWARD).transliterate(
        "\n".join(units)
    )
    return {
        unit: _strip_icu_markers(unit, text)
        for unit, text in zip(units, romanized.split("\n"))
    }


def _strip_icu_markers(unit: str, romanized: str) -> str:
    """Strip the markers that ICU adds for reversibility, since they would split words."""
    is_word_char = unicodedata.category(unit[0])[0] in "LMN"
    return re.sub("[^A-Za-z0-9]", "" if is_word_char else " ", romanized)
