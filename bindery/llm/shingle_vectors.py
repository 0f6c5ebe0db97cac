"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

Distinct texts are hash-partitioned into *shards* of a few megabytes, and shingles into the same
number of *buckets*. Each shard pre-aggregates its shingle counts into one packed row per bucket.
This avoids skew: a passage found in a third of all texts is still shuffled only once per shard.
Each bucket sums the counts and returns frequencies only for shingles shared by multiple texts.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import first, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from bindery.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    pack,
    splitmix64,
    unpack,
)
from bindery.llm.texts import Columns, map_chunks, split_on_whitespace
from bindery.llm.weighted_sampling import draw_consistent_samples

_SHARD_BYTES = 4 << 20
_BYTES_PER_TEXT = 256
_MIN_SHARDS = 16
_MAX_CACHED_TEXTS = 500_000

_VECTORS_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "size": pa.int64(),
        "total": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive lowercase words, or all words of a shorter text. Its
    weight is ``1 + ln(count)`` times its IDF, which decreases with the log of the number of
    distinct texts containing it, from 1 for one text to ``idf_floor`` for all. Without a floor, the
    text shared by a large near-duplicate cluster would lose its weight and the cluster would be
    missed.

    A pair at the threshold collides in at least one of the ``bands`` with 99.9% probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 24
    samples_per_band: int = 6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.idf_floor <= 1):
            raise ValueError("threshold and idf_floor must be above 0 and at most 1.")
        if min(self.shingle_words, self.bands, self.samples_per_band) < 1:
            raise ValueError(
                "shingle_words, bands and samples_per_band must be at least 1."
            )

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, within rounding tolerance."""
        return intersection >= (self.threshold - 1e-9) * union


def build_candidate_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, config: SimilarityConfig
) -> DataFrame:
    """Return one row for each distinct ``(digest, text)`` that could have a near duplicate.

    ``n_texts`` and ``n_bytes`` are the count and total size of the distinct texts. A pair's
    similarity is bounded by the fraction of either text's weight in shingles shared with any other
    text. This bound is below the threshold for most texts, so they are pruned without losing pairs.

    Each row has the text's LSH ``bands``, its ``total`` weight, and its ``size`` shared
    ``shingles`` with their ``weights``. ``node`` is the mean IDF followed by the digest, so the
    most representative text sorts first.
    """
    n_shards = max(
        math.ceil((n_bytes + n_texts * _BYTES_PER_TEXT) / _SHARD_BYTES), _MIN_SHARDS
    )
    shards = shard_distinct_texts(texts, n_shards)
    partial_counts = shards.groupBy("shard").applyInArrow(
        lambda shard: _count_shard_shingles(shard, n_shards, config),
        "shard long, bucket long, prints binary, counts binary",
    )
    doc_freqs = partial_counts.groupBy("bucket").applyInArrow(
        _count_bucket_shingles, "shard long, keys binary, frequencies binary"
    )
    return (
        shards.groupBy("shard")
        .cogroup(doc_freqs.groupBy("shard"))
        .applyInArrow(
            lambda shard, freqs: _build_weighted_vectors(
                shard, freqs, n_shards, n_texts, config
            ),
            from_arrow_schema(_VECTORS_SCHEMA),
        )
    )


def shard_distinct_texts(texts: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per distinct ``(digest, text)``, with its ``shard`` and hashed ``words``.

    A heavily duplicated text is still emitted by every task that read it. Those rows are
    deduplicated as they stream in, within the same shuffle, so a shard loaded into memory never
    contains duplicates.
    """
    hashed = map_chunks(
        texts, _PartitionDeduplicator().hash_words, "digest binary, words binary"
    )
    sharded = hashed.withColumn("shard", pmod(xxhash64("digest"), lit(n_shards)))
    grouped = sharded.repartition("shard").groupBy("shard", "digest")
    return grouped.agg(first("words").alias("words"))


class _PartitionDeduplicator:
    """Deduplicates texts within each task to reduce shuffle volume."""

    def __init__(self):
        self._seen: set[bytes] = set()

    def hash_words(self, chunk: pa.RecordBatch) -> Columns:
        if len(self._seen) > _MAX_CACHED_TEXTS:
            self._seen.clear()
        digests = chunk["digest"].to_pylist()
        unseen = {
            digest: row
            for row, digest in enumerate(digests)
            if digest not in self._seen
        }
        self._seen.update(unseen)
        words = split_on_whitespace(
            pc.utf8_lower(chunk["text"].take(np.fromiter(unseen.values(), int)))
        )
        hashes = hash_strings(words.vocabulary).astype(np.uint32)[words.codes]
        return {"digest": list(unseen), "words": pack(hashes, words.offsets)}


def _extract_shingles(
    shard: pa.Table, width: int
) -> dict[bytes, tuple[np.ndarray, np.ndarray]]:
    """Return the distinct 64-bit shingle hashes and their counts for each text that has words."""
    words, offsets = unpack(shard["words"], np.uint32)
    factors = splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    return {
        digest: np.unique(
            splitmix64(np.correlate(words[a:b], factors[: b - a])), return_counts=True
        )
        for digest, (a, b) in zip(shard["digest"].to_pylist(), pairwise(offsets))
        if a < b
    }


def _keys(
    text_shingles: dict[bytes, tuple[np.ndarray, np.ndarray]], n_buckets: int
) -> np.ndarray:
    """Return each shingle's aggregation key: bucket in the high 32 bits, fingerprint in the low 32.

    Bucket size is independent of corpus size, so about one shingle in 6,000 has a fingerprint
    collision. That only affects its IDF: bands use the full hash, and verification its high half.
    """
    shingles = np.concatenate(
        [np.empty(0, np.uint64), *(hashes for hashes, _ in text_shingles.values())]
    )
    return shingles % np.uint64(n_buckets << 32)


def _count_shard_shingles(
    shard: pa.Table, n_buckets: int, config: SimilarityConfig
) -> pa.Table:
    text_shingles = _extract_shingles(shard, config.shingle_words)
    keys, counts = np.unique(_keys(text_shingles, n_buckets), return_counts=True)
    buckets, sizes = np.unique(keys >> np.uint64(32), return_counts=True)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "prints": pack(keys.astype(np.uint32), lengths_to_offsets(sizes)),
            "counts": pack(counts.astype(np.uint32), lengths_to_offsets(sizes)),
        }
    )


def _count_bucket_shingles(bucket: pa.Table) -> pa.Table:
    fingerprints, offsets = unpack(bucket["prints"], np.uint32)
    _, inverse = np.unique(fingerprints, return_inverse=True)
    frequencies = np.bincount(inverse, unpack(bucket["counts"], np.uint32)[0])[inverse]
    is_shared = frequencies > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    columns = {
        "shard": bucket["shard"],
        "keys": pack(
            fingerprints[is_shared] + np.uint64(bucket["bucket"][0].as_py() << 32),
            offsets,
        ),
        "frequencies": pack(frequencies[is_shared].astype(np.float32), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _build_weighted_vectors(
    shard: pa.Table,
    doc_freqs: pa.Table,
    n_buckets: int,
    n_texts: int,
    config: SimilarityConfig,
) -> pa.Table:
    text_shingles = _extract_shingles(shard, config.shingle_words)
    shared_keys = pa.array(unpack(doc_freqs["keys"], np.uint64)[0])
    indices = (
        pc.index_in(_keys(text_shingles, n_buckets), shared_keys)
        .fill_null(len(shared_keys))
        .to_numpy()
    )
    frequencies = np.append(
        unpack(doc_freqs["frequencies"], np.float32)[0], np.float32(1)
    )[indices]
    offsets = lengths_to_offsets(
        [len(shingles) for shingles, _ in text_shingles.values()]
    )
    rows = []
    for (digest, (shingles, counts)), (a, b) in zip(
        text_shingles.items(), pairwise(offsets)
    ):
        is_shared = frequencies[a:b] > 1
        idf = 1 - (1 - config.idf_floor) * np.log(frequencies[a:b]) / math.log(
            max(n_texts, 2)
        )
        weights = (1 + np.log(counts, dtype=np.float32)) * idf
        total = weights.sum(dtype=float)
        if config.reaches(weights[is_shared].sum(dtype=float), total):
            rows.append(
                {
                    "node": np.array(idf.mean(), ">f4").tobytes() + digest,
                    "bands": _compute_lsh_bands(shingles, weights, config),
                    "size": is_shared.sum(),
                    "total": total,
                    "shingles": (shingles[is_shared] >> np.uint64(32))
                    .astype(np.uint32)
                    .tobytes(),
                    "weights": weights[is_shared].tobytes(),
                }
            )
    return pa.Table.from_pylist(rows, _VECTORS_SCHEMA)


def _compute_lsh_bands(
    shingles: np.ndarray, weights: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    n_samples = config.bands * config.samples_per_band
    samples = draw_consistent_samples(shingles, weights, n_samples, config.seed)
    return samples.reshape(config.bands, -1).sum(axis=1).view(np.int64)
