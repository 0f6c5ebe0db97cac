"""Byte-aligned variable-length encoding of unsigned 32-bit integers, with separate control bytes.

Each integer is stored as its one to four low bytes. A control byte holds the lengths, minus one, of
four integers, starting at its lowest two bits. See Lemire, Kurz and Rupp, "Stream VByte", 2018.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# For each control byte, which of the 16 little-endian bytes of its four integers are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(len(values) + -len(values) % 4, "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8)[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers, looking up the byte positions for each control byte."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[_stored_byte_indices(control)] = data
    return padded.view("<u4")[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
