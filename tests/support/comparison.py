"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same tables."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# A sum on a half-cent boundary can round either way, depending on summation order.
_CENT_TOLERANCE = 0.0100001
ROUNDED_COLUMNS = {
    "customers_by_channel_month": dict.fromkeys(
        ("total_revenue", "avg_projected_ltv", "avg_order_value"), _CENT_TOLERANCE
    ),
    "channel_rollup": {"avg_projected_ltv": _CENT_TOLERANCE},
    "sku_performance": {"avg_selling_price": _CENT_TOLERANCE},
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [f"{value + 0.0:.4e}" for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame,
    expected: Iterable[Sequence],
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that the DataFrame has the expected rows, in any order, within float tolerance."""
    columns = actual.columns
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for column, actual_value, expected_value in zip(
            columns, actual_row, expected_row, strict=True
        ):
            assert _values_match(
                actual_value, expected_value, (tolerances or {}).get(column, 1e-9)
            ), f"{column}: {actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str | Path, query_name: str = ""
) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL query's result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = (
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        )
        schema = list(zip(expected.columns, spark_types))
        assert actual.dtypes == schema, f"{actual.dtypes} != {schema}"
        assert_rows_equal(actual, expected.fetchall(), ROUNDED_COLUMNS.get(query_name))


def read_csv_report(folder: Path) -> list[dict[str, str]]:
    """Read the records of a CSV export in file order, as a downstream consumer would."""
    records = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records
