"""Build small raw tables from partially specified rows. All people and figures are synthetic."""

import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from profitloom.sources import schemas

TABLES = {
    item.name: item
    for item in vars(schemas).values()
    if isinstance(item, schemas.Table)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PROFILE_PATHS = {
    "ip": "sys_meta.last_login_ip",
    "region": "account_details.geo_segmentation.macro_region",
    "goals": "account_details.preferences.secondary_goals",
    "channel": "acquisition_telemetry.source.utm_medium",
    "click": "acquisition_telemetry.source.click_id",
    "tier": "financial_metrics_v2.status.tier",
    "points": "financial_metrics_v2.status.reward_points",
    "ltv": "financial_metrics_v2.projected_ltv_at_signup_usd",
    "updated": "financial_metrics_v2.last_model_update",
    "risk": "financial_metrics_v2.risk_factors.return_rate_pct",
    "lock": "financial_metrics_v2.risk_factors.fraud_lock",
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw table in Arrow, generating row numbers and setting omitted columns to null."""
    table = TABLES[table_name]
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.kind]) for field in table.all_fields
    )
    numbered_rows = [
        {table.position: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].ddl
    )


def read_tables(folder: str) -> dict[str, list[dict]]:
    """Read the rows of every raw table in an input directory, keyed by table name."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every raw table to an input directory as Parquet; omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_order_line(
    customer: str | None = "CUST-1", day: str | None = "2024-01-15", **overrides
) -> dict:
    """Build an order line with a revenue of 10 and a margin of 3, unless overridden."""
    return {
        "order_id": f"{customer} on {day}",
        "order_date": day,
        "customer_id": customer,
        "product_id": "SKU-1",
        "category": "Bedding",
        "quantity": 1,
        "selling_price": 10.0,
        "cost_price": 4.0,
        "shipping_cost": 2.0,
        "payment_processing_fee": 1.0,
        "return_flag": 0,
        **overrides,
    }


def make_profile_document(**attributes) -> dict:
    """Build a nested profile document containing only the given attributes."""
    root: dict = {}
    for attribute, value in attributes.items():
        *parents, leaf = _PROFILE_PATHS[attribute].split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return root


def make_profile_row(customer: str, **attributes) -> dict:
    profile_json = json.dumps(make_profile_document(**attributes))
    return {"profile_key": f"usr_profile_{customer}", "profile_json": profile_json}
