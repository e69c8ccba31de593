"""Access to the raw tables in an input directory, in any supported format."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, concat_ws, expr, lit, ltrim
from pyspark.sql.types import NumericType

from profitloom.errors import MissingSourceError, SchemaError
from profitloom.functions.dates import parse_timestamp
from profitloom.functions.numbers import nan_to_null, to_number
from profitloom.master.ledger import standardize_dates
from profitloom.operators.columns import quoted, small_frame, with_column_evaluated_once
from profitloom.sources import schemas
from profitloom.sources.delimited import read_csv_table, read_shift_log
from profitloom.sources.discovery import (
    ROLE_CANDIDATES,
    validate_roles,
    choose_order_tables,
)
from profitloom.sources.file_sets import (
    fail_on_bad_files,
    read_all_files,
    read_files,
    reject_empty_files,
)
from profitloom.sources.keyed_json import latest_entries, explode_entries
from profitloom.sources.spreadsheets import read_workbook_table
from profitloom.sources.sqlite import LAYOUT_TYPE, DatabaseFiles
from profitloom.storage.files import exists, join_path
from profitloom.storage.workspace import materialize

log = logging.getLogger(__name__)

Readers = dict[str, Callable[[str], DataFrame]]

_DATABASE_SUFFIXES = (".db", ".sqlite")

# The ledger's declared column for each role, as (source header, column name).
_DECLARED_ROLES = {
    "customer_column": ("CustomerID", "customer_id"),
    "date_column": ("OrderDate", "order_date"),
    "order_column": ("OrderID", "order_id"),
    "quantity_column": ("Quantity", "quantity"),
    "price_column": ("SellingPrice", "selling_price"),
}


class DiscoveredOrders(NamedTuple):
    """The selected order table, its column roles, and its rows with standard column names."""

    table_name: str
    roles: dict[str, str | None]
    lines: DataFrame


class Sources:
    """The raw tables in an input directory, each conformed to its declared schema.

    Each table is read from the file or directory ``<table name>.parquet``, falling back to its
    source system's format, detected by suffix. No cleaning is applied, except that order dates
    matching one of the ``date_formats``, such as ``dd/MM/yyyy``, are converted to ISO dates.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ()
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._date_formats = date_formats

    @cached_property
    def ledger(self) -> DataFrame:
        """``order_ledger``: one row per order line received. Also reads ``.db`` or ``.sqlite``."""

        def read_database(path: str) -> DataFrame:
            # Materialize as Parquet to decode only once and give the optimizer size statistics.
            return materialize(DatabaseFiles(self._spark, path).read_ledger(), "ledger")

        ledger = self._read(
            schemas.LEDGER, dict.fromkeys(_DATABASE_SUFFIXES, read_database)
        )
        return standardize_dates(ledger, *self._date_formats)

    @cached_property
    def ledger_by_file(self) -> DataFrame | None:
        """The ledger from `DatabaseFiles.ledger_by_file`, or None if the source is not SQLite."""
        suffix, path = self._locate(schemas.LEDGER, [".parquet", *_DATABASE_SUFFIXES])
        if suffix == ".parquet":
            return None
        ledger = DatabaseFiles(self._spark, path).ledger_by_file()
        return standardize_dates(ledger, *self._date_formats)

    @cached_property
    def profiles(self) -> DataFrame:
        """``customer_profiles``: one JSON document per profile key. Also reads keyed ``.json``."""

        def read_keyed_json(path: str) -> DataFrame:
            files = reject_empty_files(read_files(self._spark, path), path)
            entries = fail_on_bad_files(explode_entries(_decode_text_files(files)))
            return latest_entries(entries, ["profile_key"], ["file_name", "entry_no"])

        return self._read(schemas.PROFILES, {".json": read_keyed_json})

    @cached_property
    def catalog(self) -> DataFrame:
        """``sku_catalog``: one row per product. Also reads ``.csv`` or ``.xlsx``."""
        return self._read_sheet(schemas.CATALOG, verbatim=["product_id"])

    @cached_property
    def spend(self) -> DataFrame:
        """``marketing_spend``: one row per spend submission. Also reads ``.csv`` or ``.xlsx``."""
        return self._read_sheet(schemas.SPEND)

    @cached_property
    def pnl(self) -> DataFrame:
        """``monthly_pnl``: one row per profit-and-loss filing. Also reads ``.csv`` or ``.xlsx``."""
        return self._read_sheet(schemas.PNL)

    @cached_property
    def rate_card(self) -> DataFrame:
        """``rate_card``: storage fees by category and handling. Also reads ``.csv`` or ``.xlsx``."""
        return self._read_sheet(schemas.RATE_CARD)

    @cached_property
    def shift_log(self) -> DataFrame:
        """``ops_log``: one row per line of the shift log. Also reads ``.log`` or ``.sys`` text."""
        readers = dict.fromkeys(
            (".log", ".sys"), lambda path: read_shift_log(self._spark, path)
        )
        return self._read(schemas.SHIFT_LOG, readers)

    @cached_property
    def profile_exports(self) -> DataFrame:
        """``profile_exports``: one row per export.

        Also reads a directory of files, using each file's modification time as ``exported_at``.
        """
        return self._read(
            schemas.PROFILE_EXPORTS,
            {"": lambda path: _decode_text_files(self._files(path))},
        )

    @cached_property
    def spend_files(self) -> DataFrame:
        """``spend_files``: one row per agency file. Also reads a directory of files."""
        return self._read(schemas.SPEND_FILES, {"": self._files})

    @cached_property
    def shop_databases(self) -> DataFrame:
        """``shop_databases``: one row per shop database. Also reads a directory of files."""
        return self._read(schemas.SHOP_DATABASES, {"": self._files})

    def discover_orders(self, **roles: str) -> DiscoveredOrders:
        """Read ``order_ledger`` without assuming its schema.

        Lines with a customer and a valid date are returned as ``customer_id``, ``order_date``,
        ``order_id`` and ``line_revenue``. Roles are inferred only if the table lacks the ledger's
        declared columns. A keyword argument such as ``price_column="SellingPrice"`` overrides the
        column for that role.
        """
        validate_roles(roles)
        suffix, path = self._locate(schemas.LEDGER, [".parquet", *_DATABASE_SUFFIXES])
        if suffix == ".parquet":
            df = self._spark.read.parquet(path)
            layout = [([(schemas.LEDGER.name, df.columns)],)]
            layouts = small_frame(self._spark, layout, f"tables {LAYOUT_TYPE}")
            table, roles = _resolve_order_table(layouts, path, roles)
        else:
            files = DatabaseFiles(self._spark, path)
            table, roles = _resolve_order_table(
                files.layouts.select("tables"), path, roles, many=True
            )
            dtypes = {column: "string" for column in roles.values() if column}
            df = materialize(files.read(table, dtypes).drop("_row_no"), "orders")
        log.info("Orders are read from table %s, with %s", table, roles)
        return DiscoveredOrders(
            table, roles, _project_order_lines(df, self._date_formats, **roles)
        )

    def _locate(self, table: schemas.Table, suffixes: list[str]) -> tuple[str, str]:
        for suffix in suffixes:
            if exists(
                self._spark, path := join_path(self._data_dir, table.name + suffix)
            ):
                return suffix, path
        expected_names = " or ".join(table.name + suffix for suffix in suffixes)
        raise MissingSourceError(f"{self._data_dir} has no {expected_names}")

    def _read(self, table: schemas.Table, native_readers: Readers) -> DataFrame:
        readers = {".parquet": self._spark.read.parquet, **native_readers}
        suffix, path = self._locate(table, list(readers))
        return table.conform(readers[suffix](path))

    def _read_sheet(
        self, table: schemas.Table, verbatim: list[str] | None = None
    ) -> DataFrame:
        readers = {
            ".csv": lambda path: read_csv_table(
                self._spark, path, table, verbatim or ()
            ),
            ".xlsx": lambda path: read_workbook_table(self._spark, path, table),
        }
        return self._read(table, readers)

    def _files(self, path: str) -> DataFrame:
        return read_all_files(self._spark, path)


def _decode_text_files(files: DataFrame) -> DataFrame:
    return files.select(
        "file_name",
        col("modified_at").alias("exported_at"),
        ltrim(col("file_bytes").cast("string"), lit("\ufeff")).alias("file_text"),
    )


def _resolve_order_table(
    layouts: DataFrame, path: str, overrides: dict[str, str], many: bool = False
) -> tuple[str, dict]:
    columns_sql = "get(filter(all_tables, one -> one.name = table_name), 0).columns"
    expected = sorted(
        {*chain(*_DECLARED_ROLES.values()), *filter(None, overrides.values())}
    )
    tables = choose_order_tables(layouts.withColumn("all_tables", col("tables")))
    tables = tables.withColumn(
        "present", array_intersect(lit(expected), expr(columns_sql))
    )
    matches = (tables.drop("all_tables").distinct() if many else tables).take(2)
    if len(matches) > 1:
        raise SchemaError(f"The files in {path} don't share one order table")
    if not matches or matches[0].table_name is None:
        raise SchemaError(f"{path} has no tables")
    roles = {role: matches[0][role] for role in ROLE_CANDIDATES}
    for names in zip(*_DECLARED_ROLES.values()):
        if set(names) <= set(matches[0].present):
            roles = dict.fromkeys(roles) | dict(zip(_DECLARED_ROLES, names))
    if missing := set(overrides.values()) - set(matches[0].present) - {None}:
        raise SchemaError(
            f"Table {matches[0].table_name} in {path} has no column {min(missing)}"
        )
    roles |= overrides
    for role in ("customer", "date"):
        if roles[f"{role}_column"] is None:
            raise SchemaError(
                f"Table {matches[0].table_name} in {path} has no {role} column"
            )
    return matches[0].table_name, roles


def _project_order_lines(
    df: DataFrame,
    date_formats: Sequence[str],
    customer_column: str,
    date_column: str,
    order_column: str | None,
    amount_column: str | None,
    quantity_column: str | None,
    price_column: str | None,
) -> DataFrame:
    """Project a Parquet scan onto order lines, with fallbacks for missing optional columns."""

    def as_string(name: str) -> Column:
        return quoted(name).cast("string")

    def as_double(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return nan_to_null(quoted(name).cast("double"))
        return to_number(as_string(name))

    revenue = lit(0.0)
    if amount_column:
        revenue = as_double(amount_column)
    elif quantity_column and price_column:
        revenue = as_double(quantity_column) * as_double(price_column)
    surrogate_order_id = concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    lines = df.select(
        as_string(customer_column).alias("customer_id"),
        as_string(date_column).alias("order_date"),
        (as_string(order_column) if order_column else surrogate_order_id).alias(
            "order_id"
        ),
        revenue.alias("line_revenue"),
    )
    lines = standardize_dates(lines, *date_formats)
    parsed = with_column_evaluated_once(
        lines, "order_date", parse_timestamp("order_date")
    )
    return parsed.dropna(subset=["customer_id", "order_date"])
