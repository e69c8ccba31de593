"""Decode the cells of a CSV file, or of a workbook's first sheet, as strings."""

import csv
import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

_DECODE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    ParseError,
    RuntimeError,
    ValueError,
    csv.Error,
    zlib.error,
)

# The ids of the built-in date and time number formats (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

Cells = dict[int, str | None]


def named_cells(file_name: str, content: bytes, headers: Sequence[str]) -> list[tuple]:
    """Parse a file into tuples of (file name, error, row number, one value per header).

    A file that can't be fully parsed, or is missing a header, produces a single error row.
    """
    null_cells = [None] * len(headers)
    try:
        rows = (
            _workbook_rows(content)
            if file_name.endswith(".xlsx")
            else _csv_rows(content)
        )
        header_positions = {
            (name or "").strip(): position
            for position, name in reversed(next(rows, {}).items())
        }
        if missing := [header for header in headers if header not in header_positions]:
            return [(file_name, f"no column {', '.join(missing)}", None, *null_cells)]
        return [
            (
                file_name,
                None,
                row_number,
                *(row.get(header_positions[header]) for header in headers),
            )
            for row_number, row in enumerate(rows, start=1)
        ]
    except _DECODE_ERRORS as error:
        return [(file_name, f"unreadable: {error}", None, *null_cells)]


def _csv_rows(content: bytes) -> Iterator[Cells]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")):
        yield {position: text or None for position, text in enumerate(record)}


def _workbook_rows(content: bytes) -> Iterator[Cells]:
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        for _, element in iterparse(archive.open(workbook.first_sheet)):
            if element.tag.endswith("}row"):
                yield workbook.cells(element)
                element.clear()


class _Workbook:
    """Workbook metadata needed to decode cells: shared strings, date styles and the epoch."""

    def __init__(self, archive: ZipFile):
        def find_elements(part: str, xpath: str) -> list[Element]:
            has_part = part in archive.namelist()
            return fromstring(archive.read(part)).findall(xpath) if has_part else []

        sheet = find_elements("xl/workbook.xml", "{*}sheets/{*}sheet")[0]
        (rel_id,) = (
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        )
        relationships = {
            item.get("Id"): item.attrib
            for item in find_elements("xl/_rels/workbook.xml.rels", "*")
        }
        self.first_sheet = posixpath.normpath(
            posixpath.join("/xl", relationships[rel_id]["Target"])
        )[1:]

        self._strings = [
            _rich_text(item) for item in find_elements("xl/sharedStrings.xml", "{*}si")
        ]
        date_format_ids = _DATE_FORMAT_IDS | {
            int(item.attrib["numFmtId"])
            for item in find_elements("xl/styles.xml", "{*}numFmts/{*}numFmt")
            if _is_date_format(item.attrib["formatCode"])
        }
        self._date_styles = {
            style_index
            for style_index, style in enumerate(
                find_elements("xl/styles.xml", "{*}cellXfs/{*}xf")
            )
            if int(style.get("numFmtId", 0)) in date_format_ids
        }
        properties = find_elements("xl/workbook.xml", "{*}workbookPr")
        self._from_1904 = any(
            item.get("date1904") in ("1", "true") for item in properties
        )

    def cells(self, row: Element) -> Cells:
        """Return a row's values keyed by column position, since the file omits empty cells."""
        values, position = {}, -1
        for cell in row.iterfind("{*}c"):
            position = (
                _column_position(cell.get("r")) if cell.get("r") else position + 1
            )
            values[position] = self._text(cell)
        return values

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(_rich_text(item) for item in cell.iterfind("{*}is"))
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return str(value == "1")
        if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            return self._date(float(value)) or value
        return value

    def _date(self, serial: float) -> str | None:
        # Excel's 1900 leap year bug: serial 60 is the nonexistent 29 February 1900.
        epoch_1900 = datetime(1899, 12, 31 if serial < 60 else 30)
        epoch = datetime(1904, 1, 1) if self._from_1904 else epoch_1900
        try:
            return (epoch + timedelta(seconds=round(serial * 86_400))).isoformat(" ")
        except OverflowError:
            return None


def _rich_text(element: Element) -> str:
    runs = element.findall("{*}t") + element.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _is_date_format(format_code: str) -> bool:
    without_literals = re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", format_code)
    return re.search("[dmy]", without_literals, re.IGNORECASE) is not None


def _column_position(address: str) -> int:
    position = 0
    for letter in address.rstrip("0123456789"):
        position = position * 26 + ord(letter) - ord("A") + 1
    return position - 1
