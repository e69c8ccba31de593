"""Builders for the synthetic XLSX workbooks and SQLite databases used in tests."""

import io
import sqlite3
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
_COLUMN_LETTERS = [first + second for first in ("", "A") for second in ascii_uppercase]
_STYLES_XML = (
    f"<styleSheet {_MAIN_XMLNS}><numFmts>"
    '<numFmt numFmtId="164" formatCode="0.00 &quot;dollars&quot;;[Red]-0.00"/>'
    '<numFmt numFmtId="165" formatCode="mmm\\-yy"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs>'
    "</styleSheet>"
)


def build_xlsx(*sheets: Iterable[Sequence], shared_strings: bool = True) -> bytes:
    """Build an XLSX file. Parts are numbered in reverse, so the first sheet isn't ``sheet1.xml``."""
    string_table: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            serial = (value - date(1899, 12, 30)).days
            return f'<c r="{address}" s="{2 + value.day % 2}"><v>{serial}</v></c>'
        if not isinstance(value, str):
            return (
                "" if value is None else f'<c r="{address}" s="1"><v>{value!r}</v></c>'
            )
        runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        string_table.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(_COLUMN_LETTERS, values)
        )
        return f"<row>{''.join(cells)}</row>"

    sheet_ids = range(len(sheets), 0, -1)
    parts = {"styles.xml": _STYLES_XML}
    for sheet_id, rows in zip(sheet_ids, sheets):
        sheet_data = f"<sheetData>{''.join(render_row(*item) for item in enumerate(rows, 1))}</sheetData>"
        parts[f"worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}>{sheet_data}</worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name="S{n}" sheetId="{n}" r:id="id{n}"/>' for n in sheet_ids
    )
    relationships_xml = "".join(
        f'<Relationship Id="id{n}" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_ids
    )
    parts["workbook.xml"] = (
        f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    if shared_strings:
        parts["sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{''.join(string_table)}</sst>"

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def build_sqlite_db(
    tables: Mapping[str, Iterable[Sequence]], script: str = ""
) -> bytes:
    """Build a SQLite file from table definitions such as ``orders (id, total)`` and their rows."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("PRAGMA user_version = 1")
        for definition, rows in tables.items():
            connection.execute(f"CREATE TABLE {definition}")
            table_name = definition.partition(" (")[0]
            for row in rows:
                connection.execute(
                    f"INSERT INTO {table_name} VALUES ({', '.join('?' * len(row))})",
                    row,
                )
        connection.executescript(script)
        return connection.serialize()
