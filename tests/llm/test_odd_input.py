"""Test every operator and stage on nulls, duplicates, long texts, column conflicts and empty input."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from bindery.llm import stages
from bindery.llm.corpus import read_table
from bindery.llm.decontamination import find_contamination
from bindery.llm.language_id import identify_languages, learn_profiles
from bindery.llm.license_scans import scan_licenses
from bindery.llm.lm_scoring import read_vocabulary, score_documents
from bindery.llm.near_duplicates import find_near_duplicate_classes
from bindery.llm.quality_classifier import grade_documents, train_quality_classifier
from bindery.llm.quality_rules import assess_quality, learn_reference_profiles
from bindery.llm.queries import SUBWORD_MODEL
from bindery.llm.secret_scans import scan_secrets
from tests.comparing import assert_rows_equal
from tests.llm.corpora import build_edge_case_corpus, generate_text, write_corpus

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row size draw weight target copies whole_epochs last_draw head digest node score words
    places spans found verdict kept ids serial n learn in hits grade _right_source""".split()

REPORTS = {
    "mixture": lambda df, _: stages.plan_production_mixture(df).repetitions(),
    "duplicates": lambda df, _: find_near_duplicate_classes(df),
    "languages": lambda df, _: identify_languages(df, learn_profiles(df)),
    "tokens": lambda df, _: stages.write_tokens(df.sparkSession, df, "").drop("file"),
    "likelihoods": lambda df, _: score_documents(
        df,
        read_vocabulary(stages.resolve_tokenizer_path(SUBWORD_MODEL)),
        learn_from=col("doc_id") > 0,
    ),
    "overlaps": lambda df, folder: find_contamination(
        df, read_table(df.sparkSession, folder, "benchmark")
    ),
    "verdicts": lambda df, _: assess_quality(df, learn_reference_profiles(df)),
    "grades": lambda df, _: grade_documents(
        df,
        train_quality_classifier(
            df, df.selectExpr("doc_id", "doc_id % 2 AS grade"), n_slots=64
        ),
        min_grade=1,
    ),
    "licenses": lambda df, _: scan_licenses(df),
    "secrets": lambda df, _: scan_secrets(df),
}
FILTERS = {
    stage.__name__: lambda df, folder, stage=stage: stage(df.sparkSession, df, folder)
    for stage in stages.CLEANING_STAGES
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows, benchmark_items = build_edge_case_corpus()
    long_rows = [
        (1000, generate_text(300_000, 1), "en", "b"),
        (1001, "x" * 20_000, "en", "b"),
    ]
    null_id_rows = [(None, None, None, None), (None, generate_text(60, 2), "en", None)]
    rows += [*rows[-9:], *long_rows, *null_id_rows * 2]
    return write_corpus(tmp_path_factory.mktemp("odd"), rows, benchmark_items)


@pytest.fixture(scope="module")
def inputs(spark, folder):
    base_df = read_table(spark, folder, "documents").repartition(3)
    extra_columns = {
        name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd name.x"]
    }
    return {
        "plain": base_df,
        "clashing": base_df.withColumns(extra_columns),
        "blank": base_df.where("coalesce(text, '') = ''"),
        "empty": base_df.where("doc_id = 0"),
    }


@pytest.fixture(scope="module")
def results(request, inputs, folder):
    """Run the selected operators concurrently, since query planning dominates on small data."""

    def run_operator(name, kind):
        result_df = (REPORTS | FILTERS)[name](inputs[kind], folder)
        return result_df.dtypes, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    names = sorted({case["name"] for case in cases})
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, kind): pool.submit(run_operator, name, kind)
            for name in names
            for kind in inputs
        }


@pytest.mark.parametrize("kind", ["plain", "blank"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_has_one_row_per_input_row(results, inputs, name, kind):
    _, rows = results[name, kind].result()
    assert_rows_equal([(row.doc_id,) for row in rows], inputs[kind].select("doc_id"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_ignores_extra_columns(results, name):
    dtypes, rows = results[name, "plain"].result()
    conflict_dtypes, conflict_rows = results[name, "clashing"].result()
    assert dtypes == conflict_dtypes
    assert_rows_equal(rows, conflict_rows)


@pytest.mark.parametrize("name", FILTERS)
def test_stage_preserves_all_input_columns(results, inputs, name):
    (_, rows), (dtypes, conflict_rows) = (
        results[name, kind].result() for kind in ("plain", "clashing")
    )
    assert dtypes == inputs["clashing"].dtypes
    assert rows and set(conflict_rows) <= set(inputs["clashing"].collect())
    assert Counter(map(tuple, rows)) == Counter(row[:4] for row in conflict_rows)


@pytest.mark.parametrize("name, n_kept", list(zip(FILTERS, [0, 1, 4, 0])))
def test_blank_texts_are_treated_as_short_uncontaminated_duplicates(
    results, name, n_kept
):
    _, rows = results[name, "blank"].result()
    assert len(rows) == n_kept


@pytest.mark.parametrize("name", REPORTS | FILTERS)
def test_empty_input_returns_no_rows_with_same_output_schema(results, name):
    dtypes, _ = results[name, "plain"].result()
    assert results[name, "empty"].result() == (dtypes, [])


@pytest.mark.parametrize("operator", ["licenses", "secrets", "verdicts"])
def test_invalid_utf8_is_read_as_replacement_characters(spark, folder, operator):
    # The text is corrupted on purpose.
    corrupt_df, repaired_df = (
        spark.sql(
            f"SELECT 1L AS doc_id, 'en' AS lang, string(x'61{hex_bytes}2062') AS text"
        )
        for hex_bytes in ("ff", "efbfbd")
    )
    assert_rows_equal(
        REPORTS[operator](corrupt_df, folder), REPORTS[operator](repaired_df, folder)
    )


@pytest.mark.parametrize("operator", ["licenses", "secrets", "mix_sources"])
def test_native_operators_avoid_python_udfs_and_text_shuffles(
    spark, folder, capsys, operator
):
    (REPORTS | FILTERS)[operator](
        read_table(spark, folder, "documents"), folder
    ).explain()
    assert not re.search(
        r"Python|Arrow|Pandas|\bExchange|Cartesian", capsys.readouterr().out
    )
