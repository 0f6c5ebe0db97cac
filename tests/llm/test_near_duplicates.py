"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from bindery.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from bindery.llm.queries import duplicate_classes
from bindery.llm.shingle_vectors import SimilarityConfig, shard_distinct_texts
from bindery.llm.weighted_sampling import draw_consistent_samples
from tests.comparing import assert_rows_equal
from tests.llm.corpora import replace_words, generate_text, stored


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    vectors = {}
    for text in {text or "" for text in texts.values()}:
        words = text.lower().encode().split()
        starts = range(max(len(words) - 4, 1) if words else 0)
        vectors[text] = Counter(tuple(words[start : start + 5]) for start in starts)
    doc_frequency = Counter(
        shingle for vector in vectors.values() for shingle in vector
    )
    for vector in vectors.values():
        for shingle, count in vector.items():
            idf = 1 - math.log(doc_frequency[shingle], len(vectors)) / 2
            vector[shingle] = (1 + math.log(count)) * idf
    totals = {text: vector.total() for text, vector in vectors.items()}
    labels = {text: text for text in vectors}
    for (a, vec_a), (b, vec_b) in combinations(vectors.items(), 2):
        intersection = sum(
            min(vec_a[shingle], vec_b[shingle])
            for shingle in vec_a.keys() & vec_b.keys()
        )
        if (
            intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        ):
            labels = {
                text: labels[a] if label == labels[b] else label
                for text, label in labels.items()
            }
    clusters = {}
    for doc_id, text in texts.items():
        clusters.setdefault(labels[text or ""], []).append(doc_id)
    return [(doc_id, min(ids), len(ids)) for ids in clusters.values() for doc_id in ids]


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(1)
    elements = np.arange(size, dtype=np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 6, (2, size))
    samples = [
        draw_consistent_samples(elements, weights, 8000, seed=0)
        for weights in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.02)


def test_clusters_match_brute_force(spark, corpus_dir):
    texts = {doc_id: row["text"] for doc_id, row in stored(corpus_dir).items()}
    expected = [(*row, row[0] == row[1]) for row in brute_force_clusters(texts)]
    assert_rows_equal(duplicate_classes(spark, corpus_dir), expected)


def test_finds_all_pairs_in_large_lsh_buckets_with_small_tiles(texts):
    # The variants are too dissimilar to link, so comparing only with the bucket leader would miss pairs.
    rng = random.Random(2)
    base = generate_text(200, 1)
    doc_texts = []
    for _ in range(40):
        variant = replace_words(base, *rng.sample(range(0, 190, 6), 3))
        doc_texts += [variant, replace_words(variant, 199)]
    chain_words = generate_text(600, 2).split()
    doc_texts += [
        " ".join(chain_words[start : start + 200]) for start in range(0, 400, 12)
    ]
    expected = brute_force_clusters(dict(enumerate(doc_texts)))
    assert Counter(size for *_, size in expected) == {2: 80, 34: 34}
    assert_rows_equal(
        find_near_duplicate_classes(
            texts(*doc_texts).repartition(4), tile_shingles=900
        ),
        expected,
    )


def test_deduplicates_large_cluster_and_keeps_documents_sharing_only_boilerplate(texts):
    base = generate_text(300, 1)
    footer = generate_text(80, 2)
    near_duplicates = [replace_words(base, position) for position in range(300)] * 2
    unrelated = [
        f"{generate_text(40, seed)} {f'{footer} ' * 6}" for seed in range(10, 310)
    ]
    deduplicated_df = drop_near_duplicates(
        texts(*near_duplicates, *unrelated).repartition(4)
    )
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,), *zip(range(600, 900))])


def test_sharding_deduplicates_across_partitions_in_one_shuffle(spark, capsys):
    text_expr = "if(id % 3 = 0, 'much copied', string(id))"
    corpus = spark.range(90, numPartitions=10).selectExpr(
        f"binary({text_expr}) digest", f"{text_expr} text"
    )
    sharded_df = shard_distinct_texts(corpus, n_shards=4)
    sharded_df.groupBy("shard").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert len(sharded_df.collect()) == 61


def test_pair_exactly_at_threshold_is_linked(texts):
    config = SimilarityConfig(shingle_words=1, idf_floor=1, bands=60)
    clusters_df = find_near_duplicate_classes(
        texts("a b c d", "A b c d e", "a a b c x"), config
    )
    assert_rows_equal(clusters_df, [(0, 0, 2), (1, 0, 2), (2, 2, 1)])


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(documents):
    text_a = generate_text(60, 1)
    text_b = generate_text(60, 2)
    rows = [
        (None, text_a, "en", "a"),
        (4, text_a, "en", "b"),
        (4, text_a, "en", "b"),
        (4, text_a, "en", "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(*rows, *[(None, text_b, None, None)] * 2)
    )
    assert_rows_equal(
        deduplicated_df, [(4, text_a, "en", "b"), (None, text_b, None, None)]
    )
