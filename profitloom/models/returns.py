"""Return probability model for order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from profitloom.functions.dates import start_of_day
from profitloom.functions.documents import extract_log_value
from profitloom.functions.identifiers import normalize_customer_id
from profitloom.functions.text import normalize_label
from profitloom.master.ledger import valid_return_flag, valid_lines
from profitloom.master.profiles import buyer_profiles
from profitloom.models.regression import fit_glm, log_scaled, with_target_encoding
from profitloom.operators.joins import lookup
from profitloom.storage.workspace import materialize

_CATEGORICAL_FEATURES = ("category", "shipping_provider", "acq_channel")


def _enrich_lines(
    ledger: DataFrame, profiles: DataFrame, products: DataFrame
) -> DataFrame:
    """Return exactly one row per valid line, with its line, customer and product features."""
    profile_rows = buyer_profiles(profiles, "return_rate_pct", "acq_channel")
    customers = profile_rows.groupBy("customer_id").agg(
        F.max("return_rate_pct").alias("customer_pct"),
        F.min("acq_channel").alias("acq_channel"),
    )
    product_rates = products.select(
        "product_id", (100 * col("return_rate")).alias("product_pct")
    )
    lines = valid_lines(ledger).withColumns(
        {
            "customer_id": normalize_customer_id("customer_id"),
            "promoted": extract_log_value("transaction_log", "promo").isNotNull(),
        }
    )
    probe = ledger.select(
        "product_id", normalize_customer_id("customer_id").alias("customer_id")
    )
    for dimension, join_key in (
        (product_rates, "product_id"),
        (customers, "customer_id"),
    ):
        lines = lookup(lines, dimension, join_key, spread_by=["row_id"], probe=probe)
    return lines.select(
        "row_id",
        "order_date",
        "return_flag",
        "selling_price",
        "customer_pct",
        "product_pct",
        "promoted",
        *(normalize_label(name).alias(name) for name in _CATEGORICAL_FEATURES),
    )


def _numeric_features() -> list[Column]:
    rate_columns = ("customer_pct", "product_pct")
    null_indicators = (col(name).isNull() for name in rate_columns)
    return [
        *map(log_scaled, (*rate_columns, "selling_price")),
        *null_indicators,
        col("promoted"),
    ]


def predict_return_probabilities(
    ledger: DataFrame, profiles: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a logistic regression on lines before the cutoff, and score those on or after it."""
    enriched = materialize(_enrich_lines(ledger, profiles, products), "return-features")
    is_holdout = col("order_date") >= start_of_day(cutoff)
    target = when(~is_holdout, valid_return_flag())
    lines = enriched
    for name in _CATEGORICAL_FEATURES:
        lines = with_target_encoding(lines, enriched, name, target, "row_id")
    features = _numeric_features() + [
        col(f"{name}_effect") for name in _CATEGORICAL_FEATURES
    ]
    probability = fit_glm(
        lines.filter(target.isNotNull()), target, features, "binomial"
    )
    return lines.filter(is_holdout).select(
        "row_id", "return_flag", probability.alias("return_probability")
    )
