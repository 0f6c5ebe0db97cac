"""Marginal word probabilities, summed over all segmentations into subword pieces.

See Kudo, "Subword Regularization", 2018. Pieces are byte strings and every word is prefixed with a
space. Each single byte is also a piece (byte fallback), so any word can be segmented.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bindery.llm.arrays import lengths_to_offsets, offsets_to_row_indices, unpack

_WORD_END = "\n"


class Lattice:
    """Segmentation lattice that matches and scores subword pieces for a batch of words.

    Pieces are stored in a double-array trie: the child of ``node`` for ``byte`` is at
    ``slot = _bases[node] + byte``, provided that ``_parents[slot] == node``.
    """

    def __init__(self, pieces: list[bytes]):
        piece_to_id = {
            piece: i for i, piece in enumerate(pieces) if ord(_WORD_END) not in piece
        }
        transitions = defaultdict(set)
        for piece in piece_to_id:
            for length, byte in enumerate(piece):
                transitions[piece[:length]].add(byte)
        slots, bases, next_free_slot = {b"": 0}, {}, 256
        for prefix, next_bytes in transitions.items():
            bases[prefix] = next_free_slot - min(next_bytes)
            slots |= {
                prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes
            }
            next_free_slot = bases[prefix] + max(next_bytes) + 1
        self._bases, self._parents, self._pieces = np.full(
            (3, next_free_slot + 256), -1, np.int32
        )
        for prefix, slot in slots.items():
            self._bases[slot] = bases.get(prefix, 0)
            self._parents[slot] = slots[prefix[:-1]] if prefix else -1
            self._pieces[slot] = piece_to_id.get(prefix, -1)

    def log_likelihoods(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        data, word_idx, starts, ends = _flatten_word_bytes(words)
        src, dst, piece_ids = self._edges(data)
        return _compute_path_log_weights(
            word_idx, starts, 0, src, dst, log_probs[piece_ids]
        )[ends]

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting words by ``counts``."""
        data, word_idx, starts, ends = _flatten_word_bytes(words)
        src, dst, piece_ids = self._edges(data)
        edge_log_probs = log_probs[piece_ids]
        forward = _compute_path_log_weights(
            word_idx, starts, 0, src, dst, edge_log_probs
        )
        backward = _compute_path_log_weights(
            word_idx, ends, np.log(counts) - forward[ends], dst, src, edge_log_probs
        )
        return np.bincount(
            piece_ids,
            np.exp(forward[src] + edge_log_probs + backward[dst]),
            len(log_probs),
        )

    def _edges(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset, end offset and piece ID of every piece match in ``data``."""
        starts = ends = np.arange(len(data), dtype=np.int32)
        nodes, edges = np.zeros_like(starts), []
        while len(starts):
            slots = self._bases[nodes] + data[ends]
            active = np.flatnonzero(self._parents[slots] == nodes)
            starts = starts[active]
            ends = ends[active] + 1
            nodes = slots[active]
            terminal = np.flatnonzero(self._pieces[nodes] >= 0)
            edges.append(
                np.stack(
                    [starts[terminal], ends[terminal], self._pieces[nodes[terminal]]]
                )
            )
        return np.hstack(edges)


def _flatten_word_bytes(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, each byte's word index, and word start and end offsets."""
    delimited = pc.binary_join_element_wise(" ", words.cast(pa.string()), _WORD_END, "")
    data, offsets = unpack(delimited, np.uint8)
    return data, offsets_to_row_indices(offsets), offsets[:-1], offsets[1:] - 1


def _compute_path_log_weights(
    word_idx: np.ndarray,
    origins: np.ndarray,
    initial_weights: np.ndarray | float,
    src: np.ndarray,
    dst: np.ndarray,
    log_probs: np.ndarray,
) -> np.ndarray:
    """Return the log of the total path weight from each word's origin to each of its positions.

    Each iteration processes, across all words, the edges starting at one distance from the origin.
    """
    weights = np.full(len(word_idx), -np.inf)
    weights[origins] = initial_weights
    distances = np.abs(src - origins[word_idx[src]])
    order = np.argsort(
        distances.astype(np.min_scalar_type(distances.max())), kind="stable"
    )
    src = src[order]
    dst = dst[order]
    log_probs = log_probs[order]
    for lo, hi in pairwise(lengths_to_offsets(np.bincount(distances))):
        targets = dst[lo:hi]
        weights[targets] = np.logaddexp(
            weights[targets], weights[src[lo:hi]] + log_probs[lo:hi]
        )
    return weights
