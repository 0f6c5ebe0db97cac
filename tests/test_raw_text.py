"""Tests that CSV and JSON Lines files parse identically whole, in any block size, or from a table."""

import random

import pytest
from pyspark.sql.functions import col, length
from bindery.sources.csv_files import split_csv
from bindery.sources.feeds import open_feed, read_feed
from bindery.sources.files import read_folder
from bindery.sources.lines import read_numbered_lines
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.raw_files import write_file
from tests.settings import configured

# Synthetic files that CSV parsers are known to handle inconsistently.
AMBIGUOUS_CSV_FILES = [
    b"Id,E\r\n1,a\n2,b\r\n3,c\n",
    b'Id,E\r\n1,"a\r\nb"\r\n',
    b'Id,E\n1,"The "Big" One"\n',
    b"Id,E\n1\rx,a\n",
    b'Id,E\r1,"a\rb"\r2,b\r',
]


def split_input_into_blocks(spark, n_blocks):
    """Temporarily configure Spark to split its input into about ``n_blocks`` blocks."""
    conf = {
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": n_blocks,
        "spark.sql.files.maxPartitionNum": 8,
    }
    return configured(spark, conf)


def generate_edge_case_files():
    # Random text with unbalanced quotes, quoted line breaks and fields that span several blocks.
    tokens = [*'"",\n\n\ra\\', '""', ',"', '",', "\r\n", "é📚", "b\n" * 30]
    rng = random.Random(6)
    prefixes = ["", '\ufeff"Id\n",x\n', "\n\n"]
    random_files = [
        (prefix + "".join(rng.choices(tokens, k=300)) + "z").encode()
        for prefix in prefixes
    ]
    return [*AMBIGUOUS_CSV_FILES, *random_files, b"", b"\n"]


def leading_cells(content):
    padded = [[*record, ""] for record in brute_force.parse_csv_records(content)[1:]]
    return [(record[0] or None, record[1] or None) for record in padded]


@pytest.mark.parametrize("block_bytes", [23, 400, None])
def test_records_match_stdlib_csv_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    for day, content in enumerate(generate_edge_case_files(), 10):
        write_file(tmp_path / f"list [{day}]_2020-01-{day}.csv", content)
    total_bytes = sum(map(len, generate_edge_case_files()))
    with (
        split_input_into_blocks(spark, total_bytes // block_bytes)
        if block_bytes
        else configured(spark, {})
    ):
        rows = (
            open_feed(spark, "subscriber_rows", str(tmp_path))
            .orderBy("row_id")
            .collect()
        )
    expected = [
        cells
        for content in generate_edge_case_files()
        for cells in leading_cells(content)
    ]
    assert [(row.profile_id, row.email) for row in rows] == expected


def test_records_from_file_table_match_stdlib_csv(feed):
    files_df = feed(
        "landed_files",
        *({"content": content} for content in generate_edge_case_files()),
    )
    expected = [
        (file_id, record_no, *cells)
        for file_id, content in enumerate(generate_edge_case_files(), 1)
        for record_no, cells in enumerate(leading_cells(content), 1)
    ]
    assert_rows_equal(
        split_csv(files_df).leading_cells(["a", "b"]).drop("file_path", "landed_at"),
        expected,
    )


def test_deal_reports_preserve_values_and_row_order(spark, raw_dir, data_root):
    def collect_sorted(df):
        return (
            df.orderBy("report_date", "row_id")
            .drop("row_id")
            .replace("", None)
            .collect()
        )

    expected = collect_sorted(read_feed(spark, str(data_root / "sf0.001"), "deal_rows"))
    with split_input_into_blocks(spark, 20):
        assert collect_sorted(read_feed(spark, raw_dir, "deal_rows")) == expected


@pytest.mark.parametrize("name", ["traffic_files", "traffic_rows"])
def test_report_block_reads_match_whole_file_reads(spark, data_dirs, tmp_path, name):
    input_dir = tmp_path / "a folder+1"
    for file in brute_force.list_landed_files(data_dirs["awkward"], "traffic/"):
        write_file(
            input_dir / str(file["file_id"]) / file["file_path"], file["content"]
        )
    expected = open_feed(spark, name, str(input_dir)).collect()
    with split_input_into_blocks(spark, 24):
        actual_df = open_feed(spark, name, str(input_dir))
    assert expected
    assert_rows_equal(actual_df, expected)


def test_resolves_columns_by_header_per_file(spark, tmp_path):
    write_file(tmp_path / "one.csv", b"A,B,A\n1,2,3\n")
    write_file(tmp_path / "other.csv", b"B,A\n2,1\n")
    records_df = split_csv(read_folder(spark, str(tmp_path))).cells_by_header(
        {"a": "A", "c": "C"}
    )
    assert_rows_equal(records_df.select("a", "c"), [("1", None)] * 2)


def test_single_dump_lines_are_numbered_in_parallel(spark, tmp_path):
    write_file(tmp_path / "dump.jsonl", "\r\n".join(map(str, range(1, 5001))).encode())
    with split_input_into_blocks(spark, 6):
        lines_df = read_numbered_lines(read_folder(spark, str(tmp_path)))
    assert sum("/lines-" in uri for uri in lines_df.inputFiles()) >= 6
    assert lines_df.filter(col("line").cast("long") == col("line_no")).count() == 5000


def test_read_folder_includes_empty_files(spark, tmp_path):
    write_file(tmp_path / "a b+c" / "empty 1%.csv", b"")
    write_file(tmp_path / "full.csv", b"x")
    write_file(tmp_path / "_SUCCESS", b"")
    files_df = (
        read_folder(spark, str(tmp_path))
        .dropna()
        .select("file_path", length("content"))
    )
    assert_rows_equal(files_df, [("a b+c/empty 1%.csv", 0), ("full.csv", 1)])
