"""Order table discovery for databases whose table and column names aren't known in advance."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_min,
    col,
    count,
    expr,
    inline_outer,
    posexplode_outer,
    struct,
    transform,
    when,
)

from profitloom.errors import SchemaError
from profitloom.functions.dates import parse_timestamp
from profitloom.functions.identifiers import normalize_customer_id
from profitloom.functions.numbers import or_zero, to_number, total
from profitloom.operators.columns import with_column_evaluated_once
from profitloom.operators.sizing import repartition_if_small
from profitloom.sources.decoders import databases
from profitloom.sources.file_sets import decode_rows
from profitloom.sources.sqlite import LAYOUT_TYPE

# A table scores one point for each pattern that matches any of its column names.
ORDER_TABLE_PATTERNS = (
    "cust|user",
    "date|created|time",
    "amount|revenue|total|net",
    "order",
)

# Candidate column names for each role, in priority order.
ROLE_CANDIDATES = {
    "customer_column": ("CustomerID", "customer_id", "cust_id", "user_id", "customer"),
    "date_column": (
        "OrderDate",
        "order_date",
        "purchase_date",
        "created_at",
        "date",
        "timestamp",
    ),
    "order_column": ("OrderID", "order_id", "transaction_id", "invoice_id"),
    "amount_column": (
        "OrderTotal",
        "order_total",
        "TotalAmount",
        "amount",
        "net_revenue",
        "revenue",
        "total",
    ),
    "quantity_column": ("Quantity", "qty", "units"),
    "price_column": ("UnitPrice", "unit_price", "price"),
}


def validate_roles(overrides: Mapping[str, str]) -> None:
    """Raise `SchemaError` for an unknown role, which would otherwise be silently ignored."""
    if unknown_roles := overrides.keys() - ROLE_CANDIDATES.keys():
        raise SchemaError(
            f"{min(unknown_roles)} is none of the roles {', '.join(ROLE_CANDIDATES)}"
        )


def with_layouts(files: DataFrame) -> DataFrame:
    """Add a ``tables`` column with each file's schema, or null if it is not a valid database."""

    def read_file_layout(file_name: str, content: bytes) -> Iterator[tuple]:
        yield file_name, content, databases.read_layout(content)

    return decode_rows(
        repartition_if_small(files.select("file_name", "file_bytes"), "file_name"),
        read_file_layout,
        f"file_name string, file_bytes binary, tables {LAYOUT_TYPE}",
    )


def list_columns(layouts: DataFrame) -> DataFrame:
    """Return one row per file, table and column, plus one ``problem`` row per unreadable file."""
    problem = when(col("tables").isNull(), "unreadable")
    return (
        layouts.select("file_name", problem.alias("problem"), inline_outer("tables"))
        .select(
            "file_name",
            "problem",
            col("name").alias("table_name"),
            posexplode_outer("columns").alias("ordinal", "column_name"),
        )
        .filter(col("table_name").isNotNull() | col("problem").isNotNull())
    )


def _table_sort_key(table: Column) -> Column:
    """Build a sort key that ranks the most likely order table first."""
    column_names = array_join(table["columns"], " ")
    score = sum(
        column_names.rlike(f"(?i){regex}").cast("int") for regex in ORDER_TABLE_PATTERNS
    )
    return struct(
        (-score).alias("demerit"),
        table["name"].alias("name"),
        table["columns"].alias("columns"),
    )


def _column_for_role(candidates: tuple[str, ...]) -> Column:
    """Return the best-matching column name, ranking exact matches above substring matches."""
    patterns = [*(rf"\A{candidate}\z" for candidate in candidates), *candidates]
    cases = " ".join(
        f"WHEN name RLIKE r'(?i){pat}' THEN {i}" for i, pat in enumerate(patterns)
    )
    ranked = f"transform(_best.columns, (name, at) -> struct(CASE {cases} END AS fit, at, name))"
    return expr(f"array_min(filter({ranked}, column -> column.fit IS NOT NULL)).name")


def choose_order_tables(layouts: DataFrame, **overrides: str) -> DataFrame:
    """Replace ``tables`` with a status, the most likely order table and its column roles.

    A column named in ``overrides`` replaces the inferred one if it exists in the table.
    """
    validate_roles(overrides)
    best_tables = with_column_evaluated_once(
        layouts, "_best", array_min(transform("tables", _table_sort_key))
    )
    roles = {
        role: _column_for_role(candidates)
        for role, candidates in ROLE_CANDIDATES.items()
    }
    for role, name in overrides.items():
        roles[role] = when(array_contains("_best.columns", name), name).otherwise(
            roles[role]
        )
    status = (
        when(col("tables").isNull(), "unreadable")
        .when(col("_best").isNull(), "no_tables")
        .when(
            col("customer_column").isNull() | col("date_column").isNull(),
            "missing_columns",
        )
        .otherwise("ok")
    )
    return best_tables.withColumns(roles).select(
        *(name for name in layouts.columns if name != "tables"),
        status.alias("file_status"),
        col("_best.name").alias("table_name"),
        (-col("_best.demerit")).alias("score"),
        *roles,
    )


def _read_order_columns(files: DataFrame, **overrides: str) -> DataFrame:
    """Infer and read each file's order columns in the same task, to avoid shuffling the files."""

    def read_rows(
        file_name: str, content: bytes, status: str, table: str, *columns: str | None
    ):
        rows = (
            databases.read_text_rows(content, table, columns)
            if status == "ok"
            else None
        )
        if rows is None:
            return [(file_name, "damaged" if status == "ok" else status, *[None] * 8)]
        _, _, order_column, amount_column, _, _ = columns
        presence_flags = (order_column is not None, amount_column is not None)
        return ((file_name, None, *presence_flags, *row) for row in rows)

    tables = choose_order_tables(with_layouts(files), **overrides)
    return decode_rows(
        tables.select(
            "file_name", "file_bytes", "file_status", "table_name", *ROLE_CANDIDATES
        ),
        read_rows,
        "file_name string, problem string, has_order_id boolean, has_amount boolean,"
        " customer string, date string, order_id string, amount string, quantity string,"
        " price string",
    )


def shop_lines(files: DataFrame, **overrides: str) -> DataFrame:
    """Return order lines with a customer and valid date. Skipped files keep a ``problem`` row."""
    revenue = when(col("has_amount"), to_number("amount")).otherwise(
        to_number("quantity") * to_number("price")
    )
    lines = _read_order_columns(files, **overrides).select(
        "file_name",
        "problem",
        normalize_customer_id("customer").alias("customer_id"),
        parse_timestamp("date").alias("order_date"),
        "has_order_id",
        "order_id",
        or_zero(revenue).alias("revenue"),
    )
    return lines.filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL OR problem IS NOT NULL"
    )


def shop_buyer_totals(files: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and first and last order date by shop file and customer.

    Skipped files keep a ``problem`` row.
    """
    per_order = (
        shop_lines(files)
        .groupBy("file_name", "problem", "customer_id", "has_order_id", "order_id")
        .agg(
            count("*").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return per_order.groupBy("file_name", "problem", "customer_id").agg(
        F.sum(when(col("has_order_id"), 1).otherwise(col("lines"))).alias(
            "order_count"
        ),
        total("revenue").alias("revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )
