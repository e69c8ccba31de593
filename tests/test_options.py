"""Tests that jobs apply date format and column role options and return their results."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profitloom import cli
from profitloom.errors import SchemaError
from profitloom.registry import JOBS
from profitloom.storage.files import join_path, list_names
from profitloom.storage.workspace import shared_folder
from tests.support import tables
from tests.support.comparison import assert_rows_equal, read_csv_report


@pytest.fixture
def data_dir(tmp_path):
    """Write a ledger with an extra discount column, one ISO date and one day-first date."""
    lines = [
        tables.make_order_line("\uffff"),
        tables.make_order_line("\uffff", "03/04/2024"),
    ]
    ledger = tables.make_arrow_table("order_ledger", lines)
    raw_dir = tables.write_tables(tmp_path / "raw")
    ledger_with_discount = ledger.append_column("discount_amount", pa.array([1.0, 1.0]))
    pq.write_table(ledger_with_discount, f"{raw_dir}/order_ledger.parquet")
    return raw_dir


def test_extra_column_is_not_inferred_as_revenue(spark, data_dir):
    customers_df = JOBS["customer_purchase_behavior"](
        spark, data_dir, date_formats=["dd/MM/yyyy"]
    )
    actual_df = customers_df.select("customer_id", "revenue", "last_order_date")
    assert_rows_equal(actual_df, [("\uffff", 20.0, datetime(2024, 4, 3))])


@pytest.mark.parametrize(
    "roles", [{"price": "cost_price"}, {"price_column": "list_price"}]
)
def test_unknown_roles_and_columns_raise_schema_error(spark, data_dir, roles):
    with pytest.raises(SchemaError, match="price"):
        JOBS["customer_purchase_behavior"](spark, data_dir, roles=roles)


def test_bi_full_run_applies_roles_and_date_formats(spark, data_dir, tmp_path):
    options = [
        "--roles",
        '{"price_column": "cost_price"}',
        "--date-format",
        "dd/MM/yyyy",
    ]
    dir_args = ["--data-dir", data_dir, "--output-dir", str(tmp_path)]
    assert cli.main(["run", "bi_full_run", *dir_args, *options]) == 0
    (customer,) = read_csv_report(tmp_path / "customer_purchase_behavior.csv")
    assert customer["revenue"] == "8.0"


def test_etl_full_run_applies_date_formats_and_cleans_up_scratch_tables(
    spark, data_dir, tmp_path
):
    scratch_dir = join_path(shared_folder(spark), "profitloom")
    tables_before = list_names(spark, scratch_dir)
    manifest_df = JOBS["etl_full_run"](
        spark, data_dir, str(tmp_path), date_formats=["dd/MM/yyyy"]
    )
    assert manifest_df.count() == 12
    lines = read_csv_report(tmp_path / "master_transactions.csv")
    assert sorted(line["order_month"] for line in lines) == ["2024-01", "2024-04"]
    assert list_names(spark, scratch_dir) == tables_before
