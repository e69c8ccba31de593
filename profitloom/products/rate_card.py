"""The storage vendor's fees by product category and handling type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from profitloom.functions.numbers import HALF_CENT, nan_to_null, or_zero
from profitloom.functions.text import normalize_label, lenient_flag, strip, title_case
from profitloom.operators.columns import nans_to_nulls, require_columns, strip_headers

FEE_COLUMN = "monthly_storage_fee_per_unit"


def handling_type() -> Column:
    """Derive the billed handling type from a raw catalog row."""
    return when(lenient_flag("eco_friendly"), "Eco-Friendly").otherwise("Standard")


def normalize_categories(rate_card: DataFrame) -> DataFrame:
    """Trim and title-case the rate card's categories to match the catalog."""
    cleaned = nans_to_nulls(strip_headers(rate_card))
    return cleaned.withColumn("category", title_case(strip("category")))


def apply_fees(catalog: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Add ``handling_type`` and the rate card fee, falling back to the catalog cost, then 0.

    Join keys must match exactly, and a product is duplicated for each matching rate card row.
    Use `compare_fees` to diagnose the affected products.
    """
    require_columns(rate_card, "The rate card", [FEE_COLUMN])
    products = catalog.withColumn("handling_type", handling_type())
    joined = nans_to_nulls(
        products.join(rate_card, ["category", "handling_type"], "left")
    )
    fee = coalesce(FEE_COLUMN, "storage_cost_per_unit", lit(0.0))
    return joined.withColumn("applied_storage_fee_per_unit", fee)


def compare_fees(catalog: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compare catalog storage costs with the rate card, ignoring case and padding in join keys."""
    join_keys = [
        normalize_label("category").alias("kind"),
        normalize_label("handling_type").alias("handling"),
    ]
    fee = nan_to_null(FEE_COLUMN)
    card_fees = rate_card.groupBy(*join_keys).agg(
        F.min(fee).alias("card_fee"), count_distinct(fee).alias("fees")
    )
    products = catalog.withColumn("handling_type", handling_type()).select(
        "product_id",
        "handling_type",
        nan_to_null("storage_cost_per_unit").alias("own_fee"),
        *join_keys,
    )
    status = (
        when(col("card_fee").isNull(), "no_card_fee")
        .when(col("fees") > 1, "card_conflict")
        .when(col("own_fee").isNull(), "no_own_fee")
        .when(F.abs(col("own_fee") - col("card_fee")) < HALF_CENT, "match")
        .otherwise("mismatch")
    )
    return products.join(card_fees, ["kind", "handling"], "left").select(
        "product_id",
        "handling_type",
        "own_fee",
        "card_fee",
        or_zero("fees").alias("card_fee_count"),
        status.alias("check_status"),
    )
