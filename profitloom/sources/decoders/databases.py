"""Read-only access to SQLite files, given as a ``file:`` URI or as raw bytes."""

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

# SQLite is dynamically typed. Values that can't be cast losslessly to the target type become null.
_CONVERSIONS = {
    "string": "CAST({0} AS TEXT)",
    "bigint": "CASE WHEN {0} = CAST({0} AS INTEGER) THEN CAST({0} AS INTEGER) END",
    "double": "CASE WHEN {0} = CAST({0} AS NUMERIC) THEN CAST({0} AS REAL) END",
}
# SQLite includes the corrupt schema in its error message, which may then be invalid UTF-8.
_CORRUPTION_ERRORS = (sqlite3.DatabaseError, UnicodeDecodeError)
_SMALLEST_ROWID = -(2**63)
_LARGEST_ROWID = 2**63 - 1


@contextmanager
def _open_database(database: str | bytes) -> Iterator[sqlite3.Connection]:
    # "immutable" disables locking and journal files, which are unreliable on shared file systems.
    target = (
        f"{database}?mode=ro&immutable=1" if isinstance(database, str) else ":memory:"
    )
    with closing(sqlite3.connect(target, uri=True)) as connection:
        if isinstance(database, bytes) and database:
            # Reset header bytes 18 and 19 to disable WAL mode, which is unsupported in memory.
            connection.deserialize(database[:18] + b"\x01\x01" + database[20:])
        yield connection


def _quote_identifier(name: str | None) -> str:
    return "NULL" if name is None else "`" + name.replace("`", "``") + "`"


def read_layout(database: str | bytes) -> list[tuple[str, list[str]]] | None:
    """Return each table with its ordered column names, or None if the database is invalid."""
    columns_by_table: dict[str, list[str]] = {}
    try:
        with _open_database(database) as connection:
            for table, column in connection.execute(
                "SELECT t.name, c.name FROM sqlite_master t, pragma_table_xinfo(t.name) c"
                " WHERE t.type = 'table' AND c.hidden <> 1 ORDER BY t.name, c.cid"
            ):
                columns_by_table.setdefault(table, []).append(column)
    except _CORRUPTION_ERRORS:
        return None
    return list(columns_by_table.items())


def read_text_rows(
    database: bytes, table: str, columns: Sequence[str | None]
) -> list[tuple] | None:
    """Read the given columns of every row as strings, or return None if the table is corrupt."""
    query = f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {_quote_identifier(table)}"
    try:
        with _open_database(database) as connection:
            connection.text_factory = lambda raw: raw.decode(errors="replace")
            rows = connection.execute(query)
            return [
                tuple(None if cell is None else str(cell) for cell in row)
                for row in rows
            ]
    except _CORRUPTION_ERRORS:
        return None


def rowid_ranges(
    database: str | bytes, table: str, rows_per_range: int
) -> Iterator[tuple]:
    """Yield inclusive rowid bounds every ``rows_per_range`` rows, regardless of gaps in the ids.

    A WITHOUT ROWID table can't be partitioned and yields a single (None, None) range.
    """
    upper_bound_query = f"SELECT _rowid_ FROM {_quote_identifier(table)} WHERE _rowid_ >= ? ORDER BY 1 LIMIT ?, 1"
    with _open_database(database) as connection:
        without_rowid_query = "SELECT count(*) FROM pragma_index_info(?)"
        if connection.execute(without_rowid_query, [table]).fetchone()[0]:
            yield None, None
            return
        lower_bound = _SMALLEST_ROWID
        while lower_bound <= _LARGEST_ROWID:
            boundary_row = connection.execute(
                upper_bound_query, [lower_bound, rows_per_range - 1]
            ).fetchone()
            upper_bound = boundary_row[0] if boundary_row else _LARGEST_ROWID
            yield lower_bound, upper_bound
            lower_bound = upper_bound + 1


def read_typed_rows(
    database: str | bytes,
    table: str,
    column_types: dict[str, str],
    lower_bound: int | None,
    upper_bound: int | None,
) -> Iterator[tuple]:
    """Yield the rows in one range from `rowid_ranges`, cast to ``column_types``.

    Each tuple starts with the rowid, or with a row number if the table has no rowids.
    """
    columns = ", ".join(
        _CONVERSIONS[data_type].format(_quote_identifier(name))
        for name, data_type in column_types.items()
    )
    select_body = f"{columns} FROM {_quote_identifier(table)}"
    with _open_database(database) as connection:
        if lower_bound is None:
            yield from connection.execute(f"SELECT row_number() OVER (), {select_body}")
        else:
            query = f"SELECT _rowid_, {select_body} WHERE _rowid_ BETWEEN ? AND ?"
            yield from connection.execute(query, [lower_bound, upper_bound])
