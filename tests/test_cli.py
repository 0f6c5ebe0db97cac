"""Tests for the command-line interface."""

import json
import uuid
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from bindery import cli, queries
from bindery.jobs.upkeep import UPDATES
from bindery.sinks.tables import CatalogTable
from bindery.sources.feeds import read_feed
from tests.comparing import assert_rows_equal
from tests.raw_files import build_csv_bytes, build_preamble, write_file


@pytest.fixture
def main(spark):
    """Yield a function that runs a CLI command using the test SparkSession."""
    with mock.patch("pyspark.sql.SparkSession.Builder.getOrCreate", return_value=spark):
        yield lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def database():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture
def publishing(database, tmp_path):
    return [
        "--warehouse",
        tmp_path / "out",
        "--database",
        database,
        "--run-day",
        "2021-01-20",
    ]


def test_list_prints_every_query_with_description(main, capsys):
    assert main("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == queries.__all__


def test_every_query_is_in_the_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in queries.__all__ if f"`{name}`" not in readme] == []


def test_query_writes_output_for_given_run_day(spark, main, data_dirs, tmp_path):
    options = [
        "--data",
        data_dirs["empty"],
        "--out",
        tmp_path / "out",
        "--run-day",
        "2018-03-31",
    ]
    assert main("query", "missing_months", *options) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize(
    "stream, feed_name",
    [
        ("traffic_reports", None),
        ("file_arrivals", None),
        ("traffic_totals", "traffic_rows"),
        ("deal_matches", "deal_rows"),
        ("report_mail", "mail_messages"),
        ("subscriber_state", "subscriber_rows"),
    ],
)
def test_watch_populates_stream_target_table(
    spark, main, raw_dir, database, publishing, tmp_path, stream, feed_name
):
    input_dir = f"{raw_dir}/traffic/5"
    if feed_name:
        input_dir = str(tmp_path / "inbox")
        read_feed(spark, raw_dir, feed_name).write.parquet(input_dir)
    assert main("watch", stream, input_dir, "--data", raw_dir, *publishing) == 0
    assert not CatalogTable(spark, f"{database}.{stream}").read().isEmpty()


def test_watch_defaults_run_day_to_current_date(spark, main, database, tmp_path):
    past_month, future_month = (
        date(date.today().year + offset, 6, 1) for offset in (-1, 1)
    )
    for month in (past_month, future_month):
        content = build_csv_bytes([["ASIN"], ["x"]], build_preamble(month))
        write_file(tmp_path / "inbox" / f"t_{month:%Y%m%d}.csv", content)
    options = [
        "--data",
        tmp_path,
        "--warehouse",
        tmp_path / "out",
        "--database",
        database,
    ]
    assert main("watch", "traffic_reports", tmp_path / "inbox", *options) == 0
    loaded_df = CatalogTable(spark, f"{database}.traffic_reports").read()
    assert_rows_equal(loaded_df.select("date"), [(past_month,)])
