"""Handing texts to NumPy code in portions of bounded size, as words or as characters."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bindery.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    chunk_by_size,
    unpack,
)
from bindery.llm.corpus import sanitized_text

# Arrays of equal length by column name.
Columns = dict[str, np.ndarray | pa.Array | list]

_CHUNK_BYTES = 4 << 20

# Every row counts as at least this many bytes, which bounds the rows of a portion too.
_MIN_ROW_BYTES = 512

# Lowers A-Z and turns every other ASCII character but letters and digits into a space.
_ALPHANUMERIC_BYTE_MAP = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    np.uint8,
)


def apply_text_udf(
    measure: Callable[[pa.Array], Columns],
    schema: str,
    portion_bytes: int = _CHUNK_BYTES,
) -> Column:
    """A struct for each ``text``, from a function that gives one value per text and field."""
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in _chunk_slices(texts, portion_bytes):
                yield pa.record_batch(
                    measure(texts[rows]), schema=fields
                ).to_struct_array()

    # Otherwise the optimizer would copy the call into every filter on its result.
    return arrow_udf(measured, declared).asNondeterministic()(sanitized_text())


def map_chunks(
    df: DataFrame,
    convert: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
    portion_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Turn each portion of rows into any number of other rows, such as its partial counts."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in chunk_batches(batches, sized_by, portion_bytes):
            yield pa.record_batch(convert(portion), schema=fields)

    return df.mapInArrow(converted, schema)


def chunk_batches(
    batches: Iterator[pa.RecordBatch], sized_by: str, portion_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes in one of their columns. A cell is never cut."""
    for batch in batches:
        yield from (
            batch[rows] for rows in _chunk_slices(batch[sized_by], portion_bytes)
        )


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts in order, as ``codes`` that index their distinct spellings."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each word stands in."""
        return offsets_to_row_indices(self.offsets)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per word for each text. Flags and whole numbers give whole numbers."""
        sums = np.bincount(self.owners, values, len(self.counts))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    blank = pc.binary_length(words).to_numpy() == 0
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(blank), offsets)
    coded = words.filter(~blank).dictionary_encode()
    return EncodedWords(coded.dictionary, coded.indices.to_numpy(), offsets)


def split_alphanumeric_words(texts: pa.Array) -> EncodedWords:
    """Lower A-Z and split at every ASCII character that is no letter or digit."""
    data, offsets = unpack(texts, np.uint8)
    return split_on_whitespace(
        pack(_ALPHANUMERIC_BYTE_MAP[data], offsets).view(pa.string())
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Words in lower case, without the punctuation that prose puts around them."""
    return pc.utf8_trim(pc.utf8_lower(words), ".,;:!?¡¿…'\"()[]«»„“”‘’")


def encode_characters(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct characters in order, each character's index among them, and the offsets."""
    data, _ = unpack(texts, np.uint8)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    present = np.bincount(points) > 0
    alphabet = [chr(point) for point in np.flatnonzero(present)]
    return (
        alphabet,
        (np.cumsum(present) - 1)[points],
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def _chunk_slices(cells: pa.Array, portion_bytes: int) -> Iterator[slice]:
    return chunk_by_size(
        np.maximum(pc.binary_length(cells).to_numpy(), _MIN_ROW_BYTES), portion_bytes
    )
