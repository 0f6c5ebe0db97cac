"""Write raw input files with the standard library, independently of the readers under test."""

import csv
import io
import json
import os
import zipfile
from datetime import date, datetime
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

from bindery.schemas import (
    DEAL_HEADERS,
    FEED_SCHEMAS,
    LIST_EXPORT_SCHEMA,
    PROMO_HEADERS,
    TRAFFIC_HEADERS,
)
from tests.brute_force import read_feed_rows

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="d mmm yy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;dollars&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs></styleSheet>"
)


class RawCell(str):
    """Raw XML for a workbook cell, written verbatim after the cell reference."""


def write_file(path: Path, content: bytes) -> str:
    """Write a file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def write_raw_feeds(data_dir: Path, output_dir: Path) -> str:
    """Export the tables in ``data_dir`` as JSON Lines files, CSV files and a workbook."""

    def group_records(name, group_key, headers):
        grouped = {}
        for row in read_feed_rows(data_dir, name):
            grouped.setdefault(row.get(group_key), [[*headers.values()]]).append(
                [*map(row.get, headers)]
            )
        return grouped

    def make_dummy_headers(schema):
        return {name: f"Column {index}" for index, name in enumerate(schema.names)}

    for name in ("books", "newsletter_books", "mail_messages"):
        lines = [
            json.dumps(row, default=datetime.isoformat)
            for row in read_feed_rows(data_dir, name)
        ]
        write_file(output_dir / name / "export.jsonl", "\n".join(lines).encode())
    for name in ("pricing", "kep_titles", "retail_catalog"):
        records = group_records(name, None, make_dummy_headers(FEED_SCHEMAS[name]))[
            None
        ]
        write_file(output_dir / name / "export.csv", build_csv_bytes(records))
    reordered_headers = dict(sorted(DEAL_HEADERS.items()))
    for day, records in group_records(
        "deal_rows", "report_date", reordered_headers
    ).items():
        write_file(
            output_dir / "deals" / f"results_{day}.csv",
            build_csv_bytes(records, mark=True),
        )
    for day, records in group_records(
        "subscriber_rows", "export_date", make_dummy_headers(LIST_EXPORT_SCHEMA)
    ).items():
        write_file(
            output_dir / "lists" / f"list_{day}.csv",
            build_csv_bytes(records, line_end="\r\n"),
        )
    for attachment in read_feed_rows(data_dir, "mail_attachments"):
        relative_path = (
            "attachments/{message_id}/{position}/{attachment_id}/{file_name}".format(
                **attachment
            )
        )
        write_file(output_dir / relative_path, attachment["content"])
    sheets = group_records("promo_rows", "tab", PROMO_HEADERS)
    write_file(output_dir / "promos" / "grid.xlsx", build_workbook_bytes(sheets))
    reports = group_records("traffic_rows", "file_id", TRAFFIC_HEADERS)
    for file in read_feed_rows(data_dir, "traffic_files"):
        path = output_dir / "traffic" / str(file["file_id"]) / file["file_name"]
        write_file(
            path, build_csv_bytes(reports.get(file["file_id"], []), file["preamble"])
        )
        # Raw files have no IDs, so offset the mtime by file_id seconds to break landing-time ties.
        os.utime(path, (0, file["landed_at"].timestamp() + file["file_id"]))
    return str(output_dir)


def build_preamble(month: date) -> str:
    """Build the first line of a traffic report whose period starts at ``month``."""
    start = f"{month.month}/{month.day}/{month:%y}"
    return f'Program=[Retail],"View=[a, b]",,"Kind=[""All""]",x,y,Viewing=[{start} - 12/31/21],z'


def build_csv_bytes(
    records, first_line=None, line_end="\n", quote_all=False, mark=False
) -> bytes:
    """Serialize records as CSV, with an optional preamble line and byte order mark."""
    buffer = io.StringIO()
    if first_line is not None:
        buffer.write(first_line + line_end)
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
    return buffer.getvalue().encode("utf-8-sig" if mark else "utf-8")


def build_workbook_bytes(
    sheets: dict[str, list[list]], shared=True, settings=""
) -> bytes:
    """Build an XLSX file. Worksheet parts are numbered in reverse to simulate reordered tabs."""
    shared_strings = {} if shared else None
    parts = {
        f"worksheets/sheet{len(sheets) - n}.xml": tab for n, tab in enumerate(sheets)
    }
    part_types = dict.fromkeys(parts, "worksheet")
    part_types |= {"sharedStrings.xml": "sharedStrings", "/xl/styles.xml": "styles"}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(tab)} r:id="{part}"/>' for part, tab in parts.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="{part}" Type="{_RELATIONSHIPS_NAMESPACE}/{part_type}" Target="{part}"/>'
        for part, part_type in part_types.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part, tab in parts.items():
            archive.writestr(
                f"xl/{part}", _build_sheet_xml(sheets[tab], shared_strings)
            )
        strings_xml = "".join(
            f"<si>{text_xml}</si>" for text_xml in shared_strings or ()
        )
        workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{settings}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>"
        )
        archive.writestr("xl/styles.xml", _STYLES_XML)
    return buffer.getvalue()


def _build_sheet_xml(rows, shared_strings) -> str:
    column_letters = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]
    rows_xml = ""
    for row_num, row in enumerate(rows, 1):
        cells = [
            (col, value) for col, value in zip(column_letters, row) if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{col}{row_num}"{_build_cell_xml(value, shared_strings)}</c>'
            for col, value in cells
        )
        rows_xml += f'<row r="{row_num}">{cells_xml}</row>' if row else ""
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _build_cell_xml(value, shared_strings) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, date):
        return f' s="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    if not isinstance(value, str):
        return f"><v>{value}</v>"
    text_xml = "<t>" + escape(value, {"\r": "_x000D_"}) + "</t>"
    if shared_strings is None:
        return f' t="inlineStr"><is>{text_xml}</is>'
    return f' t="s"><v>{shared_strings.setdefault(text_xml, len(shared_strings))}</v>'
