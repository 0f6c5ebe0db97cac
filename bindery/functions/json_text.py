"""Strict JSON parsing.

Spark's parsers stop after the first complete value and ignore trailing content. To detect this,
the input is wrapped in an array and followed by an end marker. The marker contains the input's
hash, so the input cannot spoof it. It is parsed as the second element only if the input is exactly
one JSON value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    rlike,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from bindery.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAY_HOLD_FRACTION = r"[:,\[]\s*-?\d++[.eE]"
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_variant(text: ColumnOrName) -> Column:
    """Parse any JSON value as a variant, returning null for invalid JSON or duplicate keys."""
    parsed = array(try_parse_json(_wrap_with_end_marker(text)))
    expected_hash = xxhash64(text)
    validated = F.filter(
        parsed, lambda v: try_variant_get(v, "$[1].seal", "long") == expected_hash
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def is_json_value(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value. Duplicate keys are allowed."""
    marker = get(
        from_json(_wrap_with_end_marker(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return marker.eqNullSafe(_build_end_marker(text))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    marker = get(
        from_json(
            _wrap_with_end_marker(text),
            "array<struct<seal: string>>",
            _STRICT_JSON_OPTIONS,
        ),
        1,
    )
    hash_matches = marker["seal"].eqNullSafe(xxhash64(text).cast("string"))
    return rlike(text, lit(r"\A\s*\{")) & hash_matches


def parse_document(
    text: ColumnOrName, schema: StructType, json_fields: Sequence[str] = ()
) -> Column:
    """Parse a JSON object using a schema with string leaves. Mismatched fields become null.

    Numbers keep their original text. Spark would parse them as doubles and turn an identifier such
    as 9790000000001.0 into 9.790000000001E12, so they are quoted first, except within
    ``json_fields``, which remain JSON strings.
    """
    parsed = from_json(text, schema, _STRICT_JSON_OPTIONS)
    parsed_lossless = from_json(
        regexp_replace(text, _NEXT_NUMBER, '$1"$2"'), schema, _STRICT_JSON_OPTIONS
    )
    for name in json_fields:
        parsed_lossless = parsed_lossless.withField(name, parsed[name])
    return when(rlike(text, lit(_MAY_HOLD_FRACTION)), parsed_lossless).otherwise(parsed)


def _build_end_marker(text: ColumnOrName) -> Column:
    return concat(lit('{"seal":'), xxhash64(text), lit("}"))


def _wrap_with_end_marker(text: ColumnOrName) -> Column:
    return concat(lit("["), text, lit(","), _build_end_marker(text), lit("]"))
