"""Decode the cells of a single XLSX file as text. Spark has no built-in source for this format.

This module is pickled by value for the executors, so it must not import from the package.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions the zip, XML and number parsers raise for a truncated, corrupt or encrypted file.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in ECMA-376 number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}


def iter_sheet_rows(content: bytes, headers: Sequence[str]) -> Iterator[tuple]:
    """Yield ``(sheet_index, sheet_name, row_index, *cells)`` for each non-empty row after row 1.

    Cells are selected by matching ``headers`` against row 1, using the first of any duplicates.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        for sheet_index, (sheet_name, part) in enumerate(workbook.sheets):
            header_positions = {}
            for row_index, cells in workbook.rows(part):
                if row_index == 1:
                    header_positions = {
                        text: col_index
                        for col_index, text in sorted(cells.items(), reverse=True)
                    }
                elif cells:
                    yield sheet_index, sheet_name, row_index, *(
                        cells.get(header_positions.get(h)) for h in headers
                    )


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook_xml = self._xml("xl/workbook.xml")
        parts = {}
        for rel in self._xml("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = (
                part
            )
        self.sheets = [
            (sheet.attrib["name"], parts[rel_id])
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        ]
        uses_1904_epoch = any(
            s.get("date1904") in ("1", "true")
            for s in workbook_xml.iterfind("{*}workbookPr")
        )
        self._day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        self._strings = [
            _join_text_runs(item) for item in self._xml(parts.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._xml(parts.get("styles")))

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each row's number and its non-empty cells, keyed by column number."""
        row_index = 0
        with self._archive.open(part) as stream:
            for _, row in ElementTree.iterparse(stream):
                namespace, _, tag = row.tag.rpartition("}")
                if tag != "row":
                    continue
                row_index = int(row.get("r", row_index + 1))
                col_index, cells = 0, {}
                for cell in row.findall(namespace + "}c"):
                    col_index = _parse_column_number(cell.get("r", "")) or col_index + 1
                    if text := self._text(cell, namespace + "}"):
                        cells[col_index] = text
                yield row_index, cells
                row.clear()

    def _text(self, cell: Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, cell.findall(namespace + "is")))
        if not value or cell_type in ("str", "e"):
            return value
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d":
            return value.partition("T")[0]
        return self._number(Decimal(value), int(cell.get("s", 0)) in self._date_styles)

    def _number(self, number: Decimal, is_date: bool) -> str:
        if is_date and 0 <= number < (date.max - self._day_zero).days + 1:
            return (self._day_zero + timedelta(days=int(number))).isoformat()
        formatted = format(number, "f")
        return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted

    def _xml(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(part))
            if part
            else Element("absent")
        )


def _join_text_runs(item: Element) -> str:
    nodes = [
        node for run in item if not run.tag.endswith("}rPh") for node in run.iter()
    ]
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[int]:
    format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.attrib["formatCode"]
        )
        if re.search("[dy]|mmm", symbols, re.IGNORECASE):
            format_ids.add(int(custom_format.attrib["numFmtId"]))
    cell_formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_formats
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
