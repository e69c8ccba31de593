"""Test order table discovery in databases with unknown schemas. All files are synthetic."""

import re
import sqlite3
from collections import defaultdict
from contextlib import closing, suppress
from datetime import datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profitloom.customers.queries import customer_purchase_behavior
from profitloom.errors import SchemaError
from profitloom.sources import Sources
from profitloom.sources.queries import (
    discover_order_table,
    shop_catalog_columns,
    shop_purchase_behavior,
)
from tests.support import files, tables
from tests.support.comparison import assert_rows_equal, read_csv_report

DAY = datetime(2024, 1, 1)
LATER = datetime(2024, 2, 1, 9, 30)

SHOP_FILES = {
    "amounts.db": files.build_sqlite_db(
        {
            "users (user_id, created_at)": [],
            "web (order_id, created_at, user_id, shipping_total, ORDER_TOTAL, qty, price)": [
                (1, "2024-01-01", "till_CUST-1_x", 9, 5, 2, 100),
                (None, "2024-02-01T09:30:00", "CUST-1", 9, " 2.5", 2, 100),
                (None, "2024-01-05", "CUST-1", 9, None, 2, 100),
                (2, "2024-01-05", "CUST-1", 9, b"7", 2, 100),
                (3, "pending", "CUST-1", 9, 50, 2, 100),
                (4, "2024-01-01", " ", 9, 50, 2, 100),
            ],
        },
        script="CREATE VIEW a_view AS SELECT * FROM web; CREATE INDEX an_index ON web (qty);",
    ),
    "prices.db": files.build_sqlite_db(
        {
            '"till `roll" (Customer, Timestamp, UnitsOut, CostPrice, SellingPrice)': [
                (42, "2024-01-01", 2, 3.0, 9.0),
                (42, "2024-01-01", 2, 3.0, 9.0),
                (42, "2024-01-01", "two", 3.0, 9.0),
            ]
        }
    ),
    "tied.db": files.build_sqlite_db(
        {
            "b (customer, date)": [("from b", "2024-01-01")],
            "a (customer PRIMARY KEY, date) WITHOUT ROWID": [("from a", "2024-01-01")],
        }
    ),
    "anonymous.db": files.build_sqlite_db(
        {"days (order_count, business_date, net)": []}
    ),
    "bare.db": files.build_sqlite_db({}),
    "junk.db": b"upload failed " * 30,
}


@pytest.fixture(scope="module")
def shops_dir(tmp_path_factory):
    rows = [
        {"file_name": name, "file_bytes": content}
        for name, content in SHOP_FILES.items()
    ]
    return tables.write_tables(tmp_path_factory.mktemp("shops"), shop_databases=rows)


def test_infers_order_table_and_column_roles_from_names(spark, shops_dir):
    web_columns = ("user_id", "created_at", "order_id", "ORDER_TOTAL", "qty", "price")
    till_columns = ("Customer", "Timestamp", None, None, "UnitsOut", "CostPrice")
    expected = [
        ("amounts.db", "ok", "web", 4, *web_columns),
        ("prices.db", "ok", "till `roll", 2, *till_columns),
        ("tied.db", "ok", "a", 2, "customer", "date", *[None] * 4),
        (
            "anonymous.db",
            "missing_columns",
            "days",
            3,
            None,
            "business_date",
            *[None] * 4,
        ),
        ("bare.db", "no_tables", *[None] * 8),
        ("junk.db", "unreadable", *[None] * 8),
    ]
    assert_rows_equal(discover_order_table(spark, shops_dir), expected)


def test_customer_totals_fall_back_to_available_columns(spark, shops_dir, tmp_path):
    expected = [
        ("amounts.db", "CUST-1", 3, 7.5, DAY, LATER),
        ("prices.db", "42", 3, 12.0, DAY, DAY),
        ("tied.db", "from a", 1, 0.0, DAY, DAY),
    ]
    assert_rows_equal(shop_purchase_behavior(spark, shops_dir, str(tmp_path)), expected)
    report = read_csv_report(tmp_path / "shop_databases_skipped.csv")
    assert {row["file_name"]: row["problem"] for row in report} == {
        "anonymous.db": "missing_columns",
        "bare.db": "no_tables",
        "junk.db": "unreadable",
    }


def test_randomly_corrupted_files_do_not_fail_the_job(spark, tmp_path):
    intact_bytes = SHOP_FILES["tied.db"]
    rng = Random(0)
    nonzero_offsets = [offset for offset, byte in enumerate(intact_bytes) if byte]
    rows = [{"file_name": "intact.db", "file_bytes": intact_bytes}]
    for offset in rng.sample(nonzero_offsets, 100):
        corrupted_bytes = intact_bytes[:offset] + b"\xff" + intact_bytes[offset + 1 :]
        rows.append({"file_name": f"{offset}.db", "file_bytes": corrupted_bytes})
    data_dir = tables.write_tables(tmp_path, shop_databases=rows)
    customers_df = shop_purchase_behavior(spark, data_dir, str(tmp_path))
    assert customers_df.filter("file_name = 'intact.db'").count() == 1
    report = read_csv_report(tmp_path / "shop_databases_skipped.csv")
    assert {"unreadable", "damaged"} <= {row["problem"] for row in report}


def sample_shop_tables(sample_dir):
    """Return the column names and rows of every table in each readable sample database."""
    shop_tables = {}
    for file in pq.read_table(f"{sample_dir}/shop_databases.parquet").to_pylist():
        with closing(sqlite3.connect(":memory:")) as conn, suppress(
            sqlite3.DatabaseError
        ):
            conn.deserialize(file["file_bytes"])
            for (name,) in conn.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            ):
                cursor = conn.execute(f'SELECT * FROM "{name}"')
                shop_tables[file["file_name"], name] = [
                    column[0] for column in cursor.description
                ], list(cursor)
    return shop_tables


def test_sample_columns_match_direct_sqlite_read(spark, sample_dir):
    expected = [
        (*table_key, *column)
        for table_key, (columns, _) in sample_shop_tables(sample_dir).items()
        for column in enumerate(columns)
    ]
    assert_rows_equal(shop_catalog_columns(spark, sample_dir), expected)


def test_sample_customer_totals_match_direct_sqlite_read(spark, sample_dir):
    def parse_number(value):
        return float(value) if re.fullmatch(r"\s*-?[\d.]+\s*", str(value)) else 0.0

    shop_tables = sample_shop_tables(sample_dir)
    purchases = defaultdict(list)
    for shop in (
        discover_order_table(spark, sample_dir).filter("file_status = 'ok'").collect()
    ):
        columns, rows = shop_tables[shop.file_name, shop.table_name]
        for row_index, row in enumerate(rows):
            get_value = dict(zip(columns, row)).get
            customer_id = re.sub(
                r".*?(CUST-\d+).*", r"\1", get_value(shop.customer_column) or ""
            ).strip()
            revenue = parse_number(get_value(shop.quantity_column)) * parse_number(
                get_value(shop.price_column)
            )
            revenue = (
                parse_number(get_value(shop.amount_column))
                if shop.amount_column
                else revenue
            )
            with suppress(ValueError):
                timestamp = datetime.fromisoformat(
                    (get_value(shop.date_column) or "").strip()
                )
                order_id = get_value(shop.order_column, row_index)
                purchases[shop.file_name, customer_id].append(
                    (order_id, revenue, timestamp)
                )
    expected = [
        (
            *customer_key,
            len(set(order_ids)),
            sum(amounts),
            min(timestamps),
            max(timestamps),
        )
        for customer_key, rows in purchases.items()
        for order_ids, amounts, timestamps in [zip(*rows)]
        if customer_key[1]
    ]
    assert_rows_equal(shop_purchase_behavior(spark, sample_dir), expected)


def test_ledger_without_order_ids_counts_one_order_per_row(spark, tmp_path):
    ledger = pa.table(
        {"user_id": [7, 7], "created_at": [DAY, DAY], "net.revenue": [2, 3]}
    )
    pq.write_table(ledger, tmp_path / "order_ledger.parquet")
    customers_df = customer_purchase_behavior(spark, str(tmp_path))
    assert_rows_equal(
        customers_df.select("customer_id", "order_count", "revenue"), [("7", 2, 5.0)]
    )


def test_inferred_column_role_can_be_overridden(spark, tmp_path):
    (tmp_path / "order_ledger.db").write_bytes(SHOP_FILES["prices.db"])
    orders = Sources(spark, str(tmp_path)).discover_orders(price_column="SellingPrice")
    assert orders.table_name == "till `roll"
    assert_rows_equal(orders.lines.select("line_revenue"), [(18.0,), (18.0,), (None,)])


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (SHOP_FILES["bare.db"], "has no tables"),
        (SHOP_FILES["anonymous.db"], "has no customer column"),
        (files.build_sqlite_db({"members (customer)": []}), "has no date column"),
    ],
    ids=["tables", "customer", "date"],
)
def test_unrecognized_ledger_raises_schema_error(spark, tmp_path, content, complaint):
    (tmp_path / "order_ledger.db").write_bytes(content)
    with pytest.raises(SchemaError, match=complaint):
        customer_purchase_behavior(spark, str(tmp_path))
