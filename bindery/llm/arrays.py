"""NumPy helpers for vectorized processing within a Spark task.

Ragged arrays are stored as a flat values array plus ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets into a flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows. Indices may repeat."""
    selected = pa.LargeListArray.from_arrays(offsets, values).take(row_indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into a binary value, which Spark transfers much faster than an array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array. Inverse of ``pack``."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offset_buf, data_buf = packed.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group values into one list per row. Values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=n_rows)), values
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices. Each may exceed ``target_size`` by less than its last row's size."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def count_pairs(
    first: np.ndarray, second: np.ndarray, n_second: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts. Requires ``second < n_second``."""
    pairs, counts = np.unique(
        first.astype(np.int64) * n_second + second, return_counts=True
    )
    return *np.divmod(pairs, n_second), counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Distinct inputs produce distinct outputs."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
