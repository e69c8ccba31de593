"""Schema definitions for all raw inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace

from profitloom.functions.numbers import to_number, to_whole_number
from profitloom.operators.columns import require_columns, strip_headers


class Field(NamedTuple):
    """A column's name, its data type and its header in the source system's exports."""

    name: str
    kind: str
    header: str | None = None


@dataclass(frozen=True)
class Table:
    """A raw input's schema. ``position`` names its row number column, which is implicit in files."""

    name: str
    fields: tuple[Field, ...]
    position: str | None = None

    @property
    def all_fields(self) -> tuple[Field, ...]:
        """All fields, starting with the row number if there is one."""
        return (
            (Field(self.position, "bigint"), *self.fields)
            if self.position
            else self.fields
        )

    @property
    def headers(self) -> list[str]:
        """The column names used in the source system's files."""
        return [field.header or field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"{field.name} {field.kind}" for field in self.all_fields)

    def conform(self, frame: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Rename, reorder and cast columns to match the schema, raising if any are missing.

        Input columns are matched by name or source header, ignoring surrounding whitespace.
        Columns in ``keep`` are appended unchanged.
        """
        header_to_name = {
            field.header: field.name for field in self.fields if field.header
        }
        frame = strip_headers(frame).withColumnsRenamed(header_to_name)
        require_columns(frame, self.name, (field.name for field in self.all_fields))
        dtypes = dict(frame.dtypes)
        return frame.select(
            *(_cast_field(field, dtypes[field.name]) for field in self.all_fields),
            *keep,
        )


def _cast_field(field: Field, source_type: str) -> Column | str:
    if source_type == field.kind:
        return field.name
    if (source_type, field.kind) == ("string", "double"):
        return to_number(field.name).alias(field.name)
    if (source_type, field.kind) == ("string", "bigint"):
        # Some tools export integers as floats (12.0) when the column contains nulls.
        return to_whole_number(regexp_replace(field.name, r"\.0*\z", "")).alias(
            field.name
        )
    return col(field.name).try_cast(field.kind).alias(field.name)


LEDGER = Table(
    "order_ledger",
    (
        Field("order_id", "string", "OrderID"),
        Field("order_date", "string", "OrderDate"),
        Field("customer_id", "string", "CustomerID"),
        Field("product_id", "string", "ProductID"),
        Field("category", "string", "Category"),
        Field("ship_region", "string", "Region"),
        Field("quantity", "bigint", "Quantity"),
        Field("selling_price", "double", "SellingPrice"),
        Field("cost_price", "double", "CostPrice"),
        Field("shipping_cost", "double", "ShippingCost"),
        Field("payment_processing_fee", "double", "PaymentProcessingFee"),
        Field("shipping_provider", "string", "ShippingProvider"),
        Field("return_flag", "bigint", "ReturnFlag"),
        Field("transaction_log", "string", "Transaction_Log"),
    ),
    position="row_id",
)
# The ledger's table name in the order database.
LEDGER_DATABASE_TABLE = "transactions_master"

PROFILES = Table(
    "customer_profiles",
    (Field("profile_key", "string"), Field("profile_json", "string")),
)

CATALOG = Table(
    "sku_catalog",
    (
        Field("product_id", "string", "ProductID"),
        Field("category", "string", "Category"),
        Field("color", "string", "Color"),
        Field("eco_friendly", "string", "EcoFriendly"),
        Field("total_revenue", "double", "TotalRevenue"),
        Field("total_units_sold", "bigint", "TotalUnitsSold"),
        Field("gross_margin", "double", "GrossMargin%"),
        Field("average_days_in_inventory", "bigint", "AverageDaysInInventory"),
        Field("return_rate", "double", "ReturnRate"),
        Field("storage_cost_per_unit", "double", "StorageCostPerUnit"),
    ),
)

SPEND = Table(
    "marketing_spend",
    (
        Field("spend_month", "string", "Month"),
        Field("channel", "string", "Channel"),
        Field("ad_spend", "double", "AdSpend"),
    ),
)

SHIFT_LOG = Table("ops_log", (Field("raw_line", "string"),), position="line_no")

PNL = Table(
    "monthly_pnl",
    (
        Field("pnl_month", "string", "Month"),
        Field("gross_revenue", "double", "GrossRevenue"),
        Field("total_cogs", "double", "TotalCOGS"),
        Field("total_discounts", "double", "TotalDiscounts"),
        Field("total_shipping", "double", "TotalShipping"),
        Field("total_payment_fees", "double", "TotalPaymentFees"),
        Field("actual_net_revenue", "double", "ActualNetRevenue"),
        Field("monthly_labor_cost", "bigint", "MonthlyLaborCost"),
        Field("warehouse_rent", "bigint", "WarehouseRent"),
    ),
    position="line_no",
)

RATE_CARD = Table(
    "rate_card",
    (
        Field("category", "string", "Category"),
        Field("handling_type", "string", "Handling_Type"),
        Field("monthly_storage_fee_per_unit", "double", "Monthly_Storage_Fee_Per_Unit"),
    ),
)

PROFILE_EXPORTS = Table(
    "profile_exports",
    (
        Field("file_name", "string"),
        Field("exported_at", "timestamp_ntz"),
        Field("file_text", "string"),
    ),
)

_FILE_FIELDS = (Field("file_name", "string"), Field("file_bytes", "binary"))
SPEND_FILES = Table("spend_files", _FILE_FIELDS)
SHOP_DATABASES = Table("shop_databases", _FILE_FIELDS)
