"""Test per-source targets from capped water-filling, and the document repetitions that meet them."""

import re
from collections import Counter
from itertools import cycle

import pytest

from bindery.llm.mixing import plan_mixture
from bindery.llm.queries import source_mixture
from tests.comparing import assert_rows_equal
from tests.llm.corpora import stored


def redistribute_iteratively(sizes, weights, max_epochs=3):
    """Cap each source's target and redistribute the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture
def corpus(documents):
    """Sources of 1,000, 100, 40 and 10 words, split into ten-word documents."""
    sources = ["large"] * 100 + ["middle"] * 10 + [None] * 4 + ["unwanted"]
    return documents(
        *((n, f"w{n} " * 10, "en", source) for n, source in enumerate(sources))
    )


@pytest.fixture
def weights(frame):
    rows = ("large", 1.0), ("middle", 1.0), (None, 1.0), (None, 1.0), ("absent", 9.0)
    return frame("source string, weight double", *rows, ("unwanted", float("nan")))


def test_targets_and_sampled_word_counts_match_brute_force(spark, corpus_dir):
    docs = stored(corpus_dir)
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    actual = source_mixture(spark, corpus_dir).collect()
    for row in actual:
        assert row.size == len(
            re.findall(r"[^ \t-\r]+", docs[row.doc_id]["text"] or "")
        )
        assert (
            row.source == docs[row.doc_id]["source"] and 0 <= row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_iteratively(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    assert len(actual) == len(docs)
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def test_redistributed_excess_can_cap_a_second_source(corpus, weights):
    # The null source is capped at 120 first; "middle" exceeds its cap of 300 only after redistribution.
    mixture = plan_mixture(corpus, weights)
    targets = [("large", 730.0), ("middle", 300.0), (None, 120.0), ("unwanted", 0.0)]
    assert_rows_equal(mixture.sources.select("source", "target"), targets)
    sample_df = mixture.sample(corpus)
    assert_rows_equal(
        sample_df.groupBy("source").count(), [("large", 73), ("middle", 30), (None, 12)]
    )
    planned_df = mixture.repetitions().filter("copies > 0").select("doc_id", "copies")
    assert_rows_equal(sample_df.groupBy("doc_id").count(), planned_df)


def test_oversized_budget_samples_each_source_up_to_its_cap(corpus, weights):
    sample_df = plan_mixture(corpus, weights, budget_share=10, max_epochs=1.5).sample(
        corpus
    )
    assert_rows_equal(
        sample_df.groupBy("source").count(), [("large", 150), ("middle", 15), (None, 6)]
    )


def test_sample_depends_on_seed_but_not_partitioning(corpus, weights):
    def collect_sample(df, seed):
        return Counter(plan_mixture(df, weights, seed=seed).sample(df).collect())

    assert (
        collect_sample(corpus, 0)
        == collect_sample(corpus.repartition(7), 0)
        != collect_sample(corpus, 1)
    )
