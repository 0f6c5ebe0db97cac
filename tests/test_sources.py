"""Tests for source readers, using standard library parsers as a reference and generated files."""

import re
import zipfile
from collections import defaultdict
from datetime import date
from io import BytesIO

import pytest

from bindery import queries
from bindery.jobs.landing import load_book_dumps, load_workbooks
from bindery.schemas import FEED_SCHEMAS, TRAFFIC_HEADERS
from bindery.sources import xlsx
from bindery.sources.csv_files import split_csv
from bindery.sources.feeds import landed_files, open_feed, read_feed
from bindery.sources.files import read_dated_files, read_folder
from tests import brute_force
from tests.awkward import write_tables
from tests.comparing import assert_rows_equal
from tests.raw_files import RawCell, build_csv_bytes, build_workbook_bytes, write_file


def test_list_exports_match_stdlib_csv(spark, data_dir):
    expected = [
        (file["file_id"], record_no, *(cell or None for cell in [*record, ""][:2]))
        for file in brute_force.list_landed_files(data_dir, "lists/")
        for record_no, record in enumerate(
            brute_force.parse_csv_records(file["content"])[1:], 1
        )
    ]
    assert_rows_equal(queries.read_list_csv(spark, data_dir), expected)


def test_traffic_reports_match_stdlib_csv(spark, data_dir):
    expected = list(brute_force.read_traffic_records(data_dir))
    assert_rows_equal(queries.read_traffic_csv(spark, data_dir), expected)
    month = next(row[2] for row in expected if row[2])
    expected_for_month = [row for row in expected if row[2] == month]
    assert_rows_equal(
        queries.read_traffic_csv(spark, data_dir, [month]), expected_for_month
    )


def test_header_drift_matches_stdlib_csv(spark, data_dir):
    known_columns = set(TRAFFIC_HEADERS.values())
    occurrences = defaultdict(dict)
    for file in brute_force.list_landed_files(data_dir, "traffic/"):
        for header in brute_force.parse_csv_records(file["content"])[1:2]:
            for name in known_columns.symmetric_difference(header):
                drift_type = "missing" if name in known_columns else "unknown"
                occurrences[name or None, drift_type][file["file_id"]] = file[
                    "landed_at"
                ]
    expected = [
        (
            *key,
            len(landing_times),
            min(landing_times.values()),
            max(landing_times.values()),
            min(landing_times),
        )
        for key, landing_times in occurrences.items()
    ]
    assert expected
    assert_rows_equal(queries.traffic_header_drift(spark, data_dir), expected)


def test_book_dumps_match_stdlib_json(spark, data_dir):
    records = brute_force.read_book_dumps(data_dir)
    expected = [
        (file["file_id"], line_no, *book.values()) for file, line_no, book in records
    ]
    assert_rows_equal(queries.read_book_dumps(spark, data_dir), expected)


def test_malformed_dump_lines_are_quarantined(spark, warehouse, tmp_path):
    # The second document is intentionally truncated, and the third has an invalid UTF-8 byte.
    content = b'\xef\xbb\xbf{"title": "A"}\n\n{"title": "B\n{"title": "\xff"}'
    write_file(tmp_path / "a b.jsonl", content)
    quarantine_table = warehouse.table("broken")
    books_df = load_book_dumps(read_folder(spark, str(tmp_path)), quarantine_table)
    assert_rows_equal(books_df.select("line_no", "title"), [(1, "A"), (4, "\ufffd")])
    quarantined_df = quarantine_table.read().select("file_path", "line_no", "line")
    assert_rows_equal(quarantined_df, [("a b.jsonl", 3, '{"title": "B')])


@pytest.mark.parametrize(
    "cell, expected",
    [
        (" a\r\n<b> ", " a\r\n<b> "),
        (date(2019, 3, 1), "2019-03-01"),
        (2.0, "2"),
        (100, "100"),
        (RawCell("><v>9.796000000015E+12</v>"), "9796000000015"),
        (RawCell(' s="2"><v>43525.75</v>'), "2019-03-01"),
        (RawCell(' s="3"><v>1.990</v>'), "1.99"),
        (RawCell(' s="1"><v>9796000000015</v>'), "9796000000015"),
        (RawCell(' t="str"><f>A1</f><v>US</v>'), "US"),
        (RawCell(' t="b"><v>1</v>'), "TRUE"),
        (RawCell(' t="inlineStr"><is><r><t>U</t></r><r><t>K</t></r></is>'), "UK"),
        (
            RawCell(' t="inlineStr"><is><t>UK</t><rPh><t>reading aid</t></rPh></is>'),
            "UK",
        ),
    ],
)
def test_workbook_cells_are_read_as_strings(cell, expected):
    content = build_workbook_bytes({"tab": [["A"], [cell]]})
    assert list(xlsx.iter_sheet_rows(content, ["A"])) == [(0, "tab", 2, expected)]


def test_workbook_reader_supports_1904_date_system():
    sheets = {"t": [["A"], [RawCell(' s="1"><v>1</v>')]]}
    content = build_workbook_bytes(sheets, settings='<workbookPr date1904="1"/>')
    assert list(xlsx.iter_sheet_rows(content, ["A"])) == [(0, "t", 2, "1904-01-02")]


def test_resolves_columns_by_header_per_sheet():
    sheets = {
        "wide": [
            [*[None] * 26, "B", "A", "A"],
            [],
            [*[None] * 26, "b", "a", "later"],
            [""],
        ],
        "narrow": [["Notes", "B"], ["only a note"]],
        "headless": [[], ["A"]],
    }
    assert list(xlsx.iter_sheet_rows(build_workbook_bytes(sheets), ["A", "B"])) == [
        (0, "wide", 3, "a", "b"),
        (1, "narrow", 2, None, None),
        (2, "headless", 2, None, None),
    ]


def test_corrupt_workbooks_are_quarantined_and_yield_no_rows(
    spark, warehouse, tmp_path
):
    valid_sheets = {"one": [["Country"], ["US"]]}
    write_file(tmp_path / "good.xlsx", build_workbook_bytes(valid_sheets))
    # These files are intentionally corrupt; in the last one, only the final sheet is affected.
    write_file(tmp_path / "empty.xlsx", b"")
    write_file(tmp_path / "cut.xlsx", build_workbook_bytes(valid_sheets)[:300])
    write_file(
        tmp_path / "late.xlsx",
        build_workbook_bytes(valid_sheets | {"two": [[RawCell("><v>x</v>")]]}),
    )
    quarantine_table = warehouse.table("unreadable")
    loaded_df = load_workbooks(read_folder(spark, str(tmp_path)), quarantine_table)
    assert_rows_equal(loaded_df.select("tab", "country"), [("one", "US")])
    quarantined_df = quarantine_table.read().dropna().select("file_path")
    assert_rows_equal(quarantined_df, [("cut.xlsx",), ("empty.xlsx",), ("late.xlsx",)])


def test_reads_all_nonempty_rows_from_landed_workbooks(spark, data_dir):
    expected = []
    for file in brute_force.list_landed_files(data_dir, "promos/"):
        if zipfile.is_zipfile(BytesIO(file["content"])):
            archive = zipfile.ZipFile(BytesIO(file["content"]))
            xml = b"".join(
                archive.read(name)
                for name in archive.namelist()
                if "worksheets/" in name
            )
            rows = re.findall(rb'(?s)<row r="(\d+)">(.*?)</row>', xml)
            nonempty_indices = [
                int(n) for n, cells in rows if re.search(rb"[^>]</[vt]>", cells)
            ]
            expected += [
                (file["file_id"], row_index)
                for row_index in nonempty_indices
                if row_index > 1
            ]
    assert_rows_equal(
        queries.read_workbooks(spark, data_dir).select("file_id", "row_index"), expected
    )


@pytest.mark.parametrize(
    "name", ["read_workbooks", "read_traffic_csv", "read_list_csv", "read_book_dumps"]
)
def test_landing_directory_and_file_table_return_same_rows(
    spark, data_dirs, tmp_path, name
):
    for file in brute_force.list_landed_files(data_dirs["sample"], ""):
        write_file(tmp_path / "landing" / file["file_path"], file["content"])
    query = getattr(queries, name)
    directory_df = query(spark, str(tmp_path))
    table_df = query(spark, data_dirs["sample"])
    assert_rows_equal(directory_df.drop("file_id"), table_df.drop("file_id"))


def test_reads_only_files_for_requested_dates(spark, tmp_path):
    for name in (
        "a/t_20200101.csv",
        "b/t_20200101.csv",
        "t_20200201.csv",
        "t_20200301.csv",
    ):
        write_file(tmp_path / name, b"x")
    files_df = read_dated_files(
        spark, str(tmp_path), [date(2020, 1, 1), date(2020, 3, 1)]
    )
    assert files_df.count() == len(files_df.inputFiles()) == 3
    assert read_dated_files(spark, str(tmp_path), []).count() == 0


def test_prefix_filter_prunes_nonmatching_files(spark, tmp_path):
    for name in ("lists/a+b 1%.csv", "dumps/gone.jsonl"):
        write_file(tmp_path / "my feeds" / "landing" / name, b"x")
    files_df = landed_files(spark, str(tmp_path / "my feeds"), prefix="lists/")
    (tmp_path / "my feeds/landing/dumps/gone.jsonl").unlink()
    assert_rows_equal(
        files_df.select("file_path", "content"), [("lists/a+b 1%.csv", b"x")]
    )


def test_large_file_records_are_distributed_across_partitions(spark, tmp_path):
    files = [
        {"content": build_csv_bytes([["Id"], *zip(range(1, n + 1))])}
        for n in (1, 100_000)
    ]
    landed_df = read_feed(
        spark, write_tables(tmp_path, {"landed_files": files}), "landed_files"
    )
    records_df = split_csv(landed_df).leading_cells(["id"])
    partition_ids_df = records_df.selectExpr(
        "spark_partition_id() AS task", "id = record_no AS in_place"
    )
    counts = partition_ids_df.groupBy("task", "in_place").count().collect()
    assert (
        sum(count for _, record_no_matches, count in counts if record_no_matches)
        == 100_001
    )
    assert max(count for *_, count in counts) < 60_000


@pytest.mark.parametrize("name", sorted(set(FEED_SCHEMAS) - {"landed_files"}))
def test_raw_feeds_match_stored_tables(spark, raw_dir, data_root, name):
    id_columns = ["doc_id", "entry_id", "row_id", "file_id", "attachment_id"]
    generated_columns = [*id_columns, "landed_at", "sheet_index"]
    raw_df = read_feed(spark, raw_dir, name)
    stored_df = read_feed(spark, str(data_root / "sf0.001"), name)
    assert raw_df.dtypes == stored_df.dtypes
    if name not in ("books", "newsletter_books", "mail_messages"):
        stored_df = stored_df.replace("", None)
    assert_rows_equal(
        raw_df.drop(*generated_columns), stored_df.drop(*generated_columns)
    )


def test_report_with_missing_column_raises(spark, tmp_path):
    write_file(tmp_path / "r.csv", build_csv_bytes([["Title"], ["x"]]))
    with pytest.raises(ValueError, match="Campaign ID"):
        open_feed(spark, "deal_rows", str(tmp_path / "r.csv"))


def test_malformed_collection_export_raises(spark, tmp_path):
    # The last line is intentionally truncated.
    write_file(tmp_path / "books.jsonl", b'{"title": "A"}\n{"title": "B')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        open_feed(spark, "books", str(tmp_path)).collect()
