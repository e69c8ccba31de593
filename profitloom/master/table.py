"""Join order lines to the customer and product dimensions.

Unmatched lines are kept, with null dimension columns. A line is duplicated only when multiple
profiles share its customer id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from profitloom.master.ledger import line_amounts, valid_lines
from profitloom.master.profiles import unlocked_customers
from profitloom.operators.joins import lookup, suffix_conflicting_columns

PRODUCT_COLUMNS = (
    "gross_margin_pct",
    "storage_cost_per_unit",
    "average_days_in_inventory",
    "inventory_cost_burden",
    "return_rate",
    "eco_friendly",
    "is_dead_stock",
)


def join_customers(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customer columns to raw ledger rows, suffixing conflicting names with ``_customer``."""
    customers = suffix_conflicting_columns(
        customers, ledger.columns, "customer_id", "_customer"
    )
    return lookup(ledger, customers, "customer_id", spread_by=["row_id"])


def build_master_table(
    ledger: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return valid ledger lines with the customer columns and `PRODUCT_COLUMNS` appended.

    Conflicting column names get the suffix ``_customer`` or ``_sku``.
    """
    lines = valid_lines(ledger)
    customers = suffix_conflicting_columns(
        customers, lines.columns, "customer_id", "_customer"
    )
    products = products.select("product_id", *PRODUCT_COLUMNS)
    products = suffix_conflicting_columns(
        products, lines.columns + customers.columns, "product_id", "_sku"
    )
    # The amount columns compress poorly, so compute them after the shuffles.
    amounts = line_amounts()
    master = lines.drop(*amounts)
    # Join the narrow product dimension first to avoid reshuffling the wide customer columns.
    for dimension, join_key in ((products, "product_id"), (customers, "customer_id")):
        master = lookup(master, dimension, join_key, spread_by=["row_id"], probe=ledger)
    master = master.withColumns(amounts)
    return master.select(
        *dict.fromkeys(lines.columns + customers.columns + products.columns)
    )


def attributed_customers(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return unlocked customers with a non-null ``acq_channel``, plus any requested columns."""
    customers = unlocked_customers(profiles, "acq_channel", *columns)
    return customers.filter(col("acq_channel").isNotNull())


def channel_lines(ledger: DataFrame, profiles: DataFrame, *columns: str) -> DataFrame:
    """Return master rows with a non-null ``acq_channel``, skipping unneeded joins and columns."""
    lines = valid_lines(ledger)
    customers = attributed_customers(profiles, *columns)
    return lookup(
        lines, customers, "customer_id", spread_by=["row_id"], how="inner", probe=ledger
    )
