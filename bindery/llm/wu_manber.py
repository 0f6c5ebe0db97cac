"""Multi-pattern search for equal-length patterns in a sequence of word ids.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994.
"""

import numpy as np

from bindery.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_BLOCK_WORDS = 2
_SLOTS_PER_BLOCK = 8
_MAX_TABLE_BITS = 24

# Each segment of this many words has its own cursor, so NumPy can advance all cursors at once.
_LANE_WORDS = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """The shift table and hash buckets for ``patterns``, with one row of unsigned ids each."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._table_bits = min(
            (patterns.size * _SLOTS_PER_BLOCK).bit_length(), _MAX_TABLE_BITS
        )

        ids = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(ids, ends - shift)] = shift
        keys = self._bucket_keys(ids, ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        ends = self._possible_ends(ids)
        keys = self._bucket_keys(ids, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        offsets = lengths_to_offsets(
            np.searchsorted(self._keys, keys, "right") - bucket_starts
        )
        candidates = offsets_to_row_indices(offsets)
        pattern_ids = self._by_key[
            bucket_starts[candidates] + np.arange(len(candidates)) - offsets[candidates]
        ]
        starts = ends[candidates] - self.length
        for i in range(self.length):
            is_match = ids[starts + i] == self.patterns[pattern_ids, i]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_ends(self, ids: np.ndarray) -> np.ndarray:
        """Scan with the shift table and return candidate end offsets, where the shift is zero."""
        cursors = np.arange(self.length, len(ids) + 1, _LANE_WORDS)
        stops = np.minimum(cursors + _LANE_WORDS, len(ids) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(ids, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(ends)

    def _slots(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(ids, ends - self._block, self._block) >> np.uint64(
            64 - self._table_bits
        )

    def _bucket_keys(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix bucket with a prefix hash to reduce candidates for common suffixes."""
        prefix_hashes = _hash_windows(
            ids, ends - self.length, self.length - self._block
        )
        return self._slots(ids, ends) << np.uint64(32) | prefix_hashes >> np.uint64(32)


def _hash_windows(ids: np.ndarray, starts: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(n_words):
        hashes = (hashes + ids[starts + i]) * _HASH_MULTIPLIER
    return hashes
