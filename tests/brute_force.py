"""Brute-force reference implementations in plain Python."""

import csv
import io
import json
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from bindery.schemas import BOOK_DOCUMENT_SCHEMA, DEAL_HEADERS, TRAFFIC_HEADERS


def read_feed_rows(data_dir, feed_name):
    """Read the rows of a feed as dicts."""
    return pq.read_table(Path(data_dir) / f"{feed_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def list_landed_files(data_dir, prefix):
    """Return the landed files whose path starts with ``prefix``."""
    return [
        f
        for f in read_feed_rows(data_dir, "landed_files")
        if f["file_path"].startswith(prefix)
    ]


def edit_distance(left, right):
    """Return the Levenshtein distance in code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def parse_metric_cell(cell):
    """Parse a float from a cell with exactly one run of digits, dots and minus signs, or return None."""
    matches = re.findall("[-0-9.]+", (cell or "").replace(",", ""))
    try:
        return float(matches[0]) if len(matches) == 1 else None
    except ValueError:
        return None


def parse_csv_records(content):
    """Parse CSV bytes into records, skipping empty lines."""
    return list(
        filter(None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))
    )


def parse_deal_report(content):
    """Parse a complete deal report into row dicts. Return an empty list for any other file."""
    try:
        *records, sentinel = parse_csv_records(content + b"\nend")
    except UnicodeDecodeError:
        return []
    if (
        sentinel != ["end"]
        or not records
        or not set(DEAL_HEADERS.values()) <= set(records[0])
    ):
        return []
    column_indexes = {
        name: records[0].index(header) for name, header in DEAL_HEADERS.items()
    }
    rows = [dict(enumerate(record)) for record in records[1:]]
    return [
        {name: row.get(index) or None for name, index in column_indexes.items()}
        for row in rows
    ]


def read_traffic_records(data_dir):
    """Yield each landed traffic record's file ID, record number, file date, stated date and raw values."""
    for file in list_landed_files(data_dir, "traffic/"):
        records = parse_csv_records(file["content"])
        for record_no, record in enumerate(records[2:], 1):
            file_date = _parse_date(r"_(\d{8})\.csv$", file["file_path"], "%Y%m%d")
            stated_date = _parse_date(
                r"=\[? *([^- ]*) *-", "".join(records[0][6:7]), "%m/%d/%y"
            )
            row = dict(zip(records[1], record))
            values = [row.get(header) or None for header in TRAFFIC_HEADERS.values()]
            yield file["file_id"], record_no, file_date, stated_date, *values


def read_book_dumps(data_dir):
    """Yield the file, line number and fields of each valid JSON object in the landed dumps."""
    for file in list_landed_files(data_dir, "dumps/"):
        for line_no, line in enumerate(file["content"].decode().split("\n"), 1):
            try:
                document = json.loads(line)
            except ValueError:
                continue
            if isinstance(document, dict):
                yield file, line_no, {
                    f.name: _convert_field(f, document.get(f.name))
                    for f in BOOK_DOCUMENT_SCHEMA
                }


def _convert_field(field, value):
    if field.dataType.typeName() == "array":
        return list(map(_to_json, value)) if isinstance(value, list) else None
    return _to_json(value)


def _to_json(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _parse_date(pattern, text, date_format):
    match = re.search(pattern, text)
    try:
        return datetime.strptime(match[1], date_format).date() if match else None
    except ValueError:
        return None
