"""Order ledger cleaning and validation.

A *valid line* has a non-null customer ID and a parseable order date. Nothing else is validated:
blank IDs, negative quantities, late-arriving records and duplicates are all retained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    substring,
    when,
)

from profitloom.functions.dates import (
    extract_iso_date,
    month_prefix,
    try_parse_timestamp,
    parse_timestamp,
)
from profitloom.functions.documents import log_keys, log_values
from profitloom.functions.identifiers import normalize_customer_id
from profitloom.functions.numbers import or_zero
from profitloom.functions.text import strip_to_null
from profitloom.operators.columns import (
    nans_to_nulls,
    row_fingerprint,
    with_column_evaluated_once,
)

# Maps checkout transaction log keys to output column names.
LOG_COLUMNS = {
    "src": "order_source",
    "pay": "payment_method",
    "promo": "promo_code",
    "auth": "auth_code",
    "note": "note",
}


def standardize_dates(ledger: DataFrame, *patterns: str) -> DataFrame:
    """Convert order dates matching the given patterns, such as ``dd/MM/yyyy``, to ISO format.

    Formats are never inferred because dates like 03/04 are ambiguous. The first matching pattern
    is used, and dates that match no pattern are left unchanged.
    """
    if not patterns:
        return ledger
    parsed = (
        try_parse_timestamp("order_date", pattern).cast("string")
        for pattern in patterns
    )
    truncated = (
        substring(timestamp, 1, len("YYYY-MM-DD HH:MM:SS")) for timestamp in parsed
    )
    return ledger.withColumn("order_date", coalesce(*truncated, "order_date"))


def line_amounts() -> dict[str, Column]:
    """Return expressions for line revenue, cost of goods sold and margin, keyed by column name."""
    revenue = col("quantity") * col("selling_price")
    cogs = col("quantity") * col("cost_price")
    margin = revenue - cogs - col("shipping_cost") - col("payment_processing_fee")
    return {"line_revenue": revenue, "line_cogs": cogs, "line_margin": margin}


def valid_lines(ledger: DataFrame) -> DataFrame:
    """Return valid lines with their parsed date, month, revenue, cost of goods sold and margin.

    Null inputs propagate to the derived amounts. Product returns are not deducted.
    """
    with_customer = nans_to_nulls(ledger.filter(col("customer_id").isNotNull()))
    lines = with_column_evaluated_once(
        with_customer, "order_date", extract_iso_date("order_date")
    ).withColumns(
        {
            "order_date": col("order_date").try_cast("timestamp_ntz"),
            "order_month": month_prefix("order_date"),
            **line_amounts(),
        }
    )
    return lines.filter(col("order_date").isNotNull())


def rejection_reason() -> Column:
    """Return the reason a raw ledger row fails validation, or null if it is valid."""
    missing_date = when(strip_to_null("order_date").isNull(), "missing_date")
    return when(col("customer_id").isNull(), "missing_customer").when(
        parse_timestamp("order_date").isNull(),
        missing_date.otherwise("unreadable_date"),
    )


def rejected_lines(ledger: DataFrame) -> DataFrame:
    """Return the raw rows that `valid_lines` drops, each with its rejection ``reason``."""
    return ledger.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def lines_with_digest(ledger: DataFrame) -> DataFrame:
    """Return valid lines with ``row_id`` replaced by ``digest``, a hash of their raw content."""
    content = ledger.drop("row_id")
    return valid_lines(content.withColumn("digest", row_fingerprint(content)))


def normalize_ids(lines: DataFrame) -> DataFrame:
    """Normalize ``customer_id`` so that it identifies the *buyer*. Blank IDs become null."""
    return with_column_evaluated_once(
        lines, "customer_id", normalize_customer_id("customer_id")
    )


def buyer_lines(lines: DataFrame) -> DataFrame:
    """Normalize customer IDs and drop lines whose ID is null or blank."""
    return normalize_ids(lines).filter(col("customer_id").isNotNull())


def valid_return_flag() -> Column:
    """Return ``return_flag`` if it is 0 or 1 and null otherwise, so its mean is the return rate."""
    return when(col("return_flag").isin(0, 1), col("return_flag"))


def parse_log_metadata(ledger: DataFrame) -> DataFrame:
    """Extract each row's `LOG_COLUMNS` and distinct key count. Duplicate keys use the last value."""
    parsed = ledger.select(
        "row_id",
        log_keys("transaction_log").alias("keys"),
        log_values("transaction_log").alias("values"),
    )
    return parsed.select(
        "row_id",
        *(
            get("values", array_position("keys", key).cast("int") - 1).alias(name)
            for key, name in LOG_COLUMNS.items()
        ),
        or_zero(array_size(array_distinct("keys"))).alias("key_count"),
    )
