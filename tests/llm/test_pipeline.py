"""End-to-end tests of the pipeline from a raw corpus to token files."""

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from bindery import scratch
from bindery.llm.__main__ import main
from bindery.llm.token_files import verify_token_files
from tests.comparing import assert_rows_equal
from tests.faults import fail_first_write_attempts
from tests.llm.corpora import replace_words, generate_text, write_corpus

QUESTION = generate_text(15, 1000)

# Clean 200-word documents: 8 in source "a" (weight 5) and 6 in source "b" (weight 2).
CLEAN_DOCUMENTS = [
    (n, generate_text(200, n), "en", "a" if n < 8 else "b") for n in range(14)
]
BAD_DOCUMENTS = [
    (20, "too short", "en", "a"),
    (21, "%%% ".join(generate_text(200, 21).split()), "en", "a"),
    (22, CLEAN_DOCUMENTS[0][1], "en", "b"),
    (23, replace_words(CLEAN_DOCUMENTS[1][1], 50), None, "a"),
    (
        24,
        f"{generate_text(100, 24)} {QUESTION.lower()} {generate_text(100, 25)}",
        "en",
        "a",
    ),
    (25, None, None, None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        CLEAN_DOCUMENTS + BAD_DOCUMENTS,
        [(1, QUESTION)],
    )


@pytest.fixture(scope="module")
def written(spark, data_dir):
    return corpus_pipeline.run(spark, data_dir).drop("file").orderBy("start").collect()


@pytest.fixture
def command(spark):
    """Run a CLI command in the test Spark session with isolated scratch space."""
    with (
        mock.patch("pyspark.sql.SparkSession.Builder.getOrCreate", return_value=spark),
        mock.patch.dict(scratch._resources_by_app_id, clear=True),
    ):
        yield lambda *args: main(list(map(str, args)))


def test_drops_bad_documents_and_mixes_sources_by_weight(written):
    copies = Counter(row.doc_id for row in written)
    assert max(copies) < 14
    # Of the 2,800-word budget, source "a" gets 2,000 (ten documents) and "b" gets 800 (four).
    assert sorted(copies[n] for n in range(8)) == [1, 1, 1, 1, 1, 1, 2, 2]
    assert sorted(copies[n] for n in range(8, 14)) == [0, 0, 1, 1, 1, 1]


def test_documents_are_contiguous_and_sorted_by_id(written):
    assert [row.doc_id for row in written] == sorted(row.doc_id for row in written)
    end_offsets = [row.start + row.n_tokens for row in written]
    assert [row.start for row in written] == [0, *end_offsets[:-1]]


def test_task_retries_do_not_change_output(spark, data_dir, written):
    with fail_first_write_attempts():
        assert_rows_equal(corpus_pipeline.run(spark, data_dir).drop("file"), written)


def test_cli_prepare_matches_pipeline_output(
    spark, command, data_dir, written, tmp_path
):
    command("prepare", "--data", data_dir, "--out", tmp_path / "tokens")
    assert_rows_equal(
        verify_token_files(spark, str(tmp_path / "tokens")).drop("file"), written
    )


def test_cli_writes_report(spark, command, data_dir, tmp_path):
    command(
        "report", "benchmark_overlap", "--data", data_dir, "--out", tmp_path / "report"
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(
        report_df.filter("contaminated").select("doc_id", "n_hit"), [(24, 15)]
    )
