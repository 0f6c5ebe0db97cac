"""Helpers for building synthetic and edge-case corpora and checking results against reference SQL."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from bindery.statements import get_statement
from tests.comparing import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "de": "en ch ung ein sch keit ü ß ver ach",
}
_COMMON_WORDS = {
    "en": "the of and to a in is that",
    "de": "der die und das mit von zu den",
}

# The secrets and license notices below are fake test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 34 ...",
    "a\x00b\x1cc\x85d\xa0e\u2028f\u3000g",
    "İSTANBUL \N{KELVIN SIGN}elvin ΟΔΟΣ ǅ J\u030c Cafe\u0301 Café, ÿ µª!?",
    "東京物語 吾輩は猫である 📚📚 नमस्ते Мельница",
    "it's <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> we'LL see.'s",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a b c a b c a b d " * 10,
    "CC-BY cc by CC_BY gnu GENERAL public\nlicense émit license, the MIT License; Apache  license",
    "📚 token=secret = abcdefghij Password: 'AKIA0000AAAA1111' "
    + "0f" * 16
    + " api_key=short",
]


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are the language's stop words."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    words = []
    for i in range(n_words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice(_COMMON_WORDS[lang].split())
            if rng.random() < 1 / 3
            else rare_word
        )
        words.append({0: word.capitalize(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(words)


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with a placeholder."""
    words = text.split()
    placeholder = "x" + "-".join(map(str, positions))
    return " ".join(
        placeholder if i in positions else word for i, word in enumerate(words)
    )


def build_edge_case_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build documents and benchmark items covering nulls, duplicates, special characters and short items."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in (9, 10, 49, 50, 400)),
        generate_text(400, 400),
    ]
    langs = ["en", None, "de"]
    sources = ["b", "B", None, "é", ""]
    rows = [
        (3 * n - 7, text, langs[n % 3], sources[n % 5]) for n, text in enumerate(texts)
    ]
    excerpt = " ".join(generate_text(400, 400).split()[100:115])
    items = [
        None,
        "?!",
        "ONE",
        "b c",
        "same line same",
        excerpt,
        excerpt.upper(),
        generate_text(10, 10),
    ]
    return rows, list(enumerate(items, 5))


def write_corpus(
    data_dir: Path, documents: list[tuple], benchmark_items: list[tuple] = ()
) -> str:
    """Write the documents and benchmark items to ``data_dir`` as Parquet."""
    string_type = pa.string()
    tables = {
        "documents": (
            documents,
            dict(
                doc_id=pa.int64(),
                text=string_type,
                lang=string_type,
                source=string_type,
            ),
        ),
        "benchmark": (benchmark_items, {"item_id": pa.int64(), "text": string_type}),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def stored(data_dir: str | Path, name: str = "documents") -> dict[int, dict]:
    """Read a table into a dict of rows keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


def get_fold(doc_id: int, n_folds: int) -> int:
    """Return a document's fold, assigned by hashing its ID."""
    return zlib.crc32(str(doc_id).encode()) % n_folds


def assert_leading_columns_match_sql(
    result: DataFrame, name: str, data_dir: str, **tables: pa.Table
) -> None:
    """Assert that the result's leading columns match the named SQL statement's schema and rows."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            tables[table_name] = pq.read_table(f"{data_dir}/{table_name}.parquet")
        for table_name, table in tables.items():
            conn.register(table_name, table)
        expected = conn.sql(get_statement(name))
        types = [
            str(data_type).lower().replace("varchar", "string")
            for data_type in expected.types
        ]
        assert result.dtypes[: len(types)] == list(zip(expected.columns, types))
        assert_rows_equal(result.select(*expected.columns), expected.fetchall())
