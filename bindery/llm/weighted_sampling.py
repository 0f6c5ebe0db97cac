"""Improved consistent weighted sampling (weighted MinHash).

Two sets produce the same sample with probability equal to their weighted Jaccard similarity. See
Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010.
"""

import numpy as np

from bindery.llm.arrays import splitmix64

# Process this many elements at a time so that memory use does not grow with the set size.
_CHUNK_SIZE = 256


def draw_consistent_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Sample from distinct 64-bit ``elements`` with positive weights, returning 64-bit hashes."""
    salts = splitmix64(
        splitmix64(np.array([seed], np.uint64)) + np.arange(n_samples, dtype=np.uint64)
    )
    columns = np.arange(n_samples)
    samples = np.zeros(n_samples, np.uint64)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    for start in range(0, len(elements), _CHUNK_SIZE):
        seeds = splitmix64(elements[start : start + _CHUNK_SIZE, None] ^ salts)
        r, c, beta = _draw_variates(seeds)
        levels = np.floor(
            np.log(weights[start : start + _CHUNK_SIZE, None], dtype="f4") / r + beta
        )
        log_a = np.log(c) - r * (levels - beta + 1)
        min_indices = log_a.argmin(axis=0), columns
        chunk_samples = seeds[min_indices] + levels[min_indices].astype(np.int64).view(
            np.uint64
        )
        samples = np.where(log_a[min_indices] < min_log_a, chunk_samples, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_indices])
    return splitmix64(samples)


def _draw_variates(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate deterministically from each seed."""
    uint16_parts = seeds.view(np.uint16).reshape(*seeds.shape, 4)
    u = [_bits_to_uniform(uint16_parts[..., i]) for i in range(4)]
    beta_bits = (seeds * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(
        np.uint16
    )
    return -np.log(u[0] * u[1]), -np.log(u[2] * u[3]), _bits_to_uniform(beta_bits)


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return (bits + np.float32(0.5)) / np.float32(1 << 16)
