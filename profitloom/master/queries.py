"""Jobs that clean the ledger and profiles, and build, validate and export the master table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from profitloom.master import quality
from profitloom.master.ledger import parse_log_metadata, rejected_lines, valid_lines
from profitloom.master.profiles import (
    customer_dimension,
    profile_goals,
    raw_customers,
    unlocked_customers,
)
from profitloom.master.table import join_customers, build_master_table
from profitloom.operators.sizing import repartition_if_small
from profitloom.products.catalog import product_dimension
from profitloom.sources import Sources
from profitloom.storage.sinks import choose_compression, read_export, write_export
from profitloom.storage.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# Columns read back to verify an export. They cover every data type and the quoting edge cases.
EXPORT_CHECK_COLUMNS = (
    "row_id",
    "order_date",
    "customer_id",
    "shipping_provider",
    "transaction_log",
    "acq_channel",
    "loyalty_tier",
    "quantity",
    "line_margin",
    "is_dead_stock",
)


def _master(sources: Sources) -> DataFrame:
    customers = customer_dimension(sources.profiles)
    return build_master_table(
        sources.ledger, customers, product_dimension(sources.catalog)
    )


def _export(
    sources: Sources, output_dir: str | None, file_format: str, compression: str | None
) -> DataFrame:
    compression = choose_compression(sources.ledger, compression)
    master = _master(sources)
    spark = master.sparkSession
    output_dir = output_dir or new_folder(spark, "export")
    path = write_export(
        master, output_dir, "master_transactions", file_format, compression
    )
    return read_export(spark, path, master.schema).select(*EXPORT_CHECK_COLUMNS)


def clean_transactions(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return valid order lines with their month and financials, and log the dropped row count."""
    ledger = Sources(spark, data_dir, date_formats).ledger
    audit = quality.ledger_audit(ledger).first()
    log.info(
        "Dropped %d of %d ledger rows as invalid", audit.rows_dropped, audit.rows_in
    )
    return valid_lines(ledger)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened customer table, and log how many locked profiles were excluded."""
    profiles = Sources(spark, data_dir).profiles
    customers = materialize(customer_dimension(profiles), "customers")
    profile_count = profiles.count()
    log.info(
        "Excluded %d of %d profiles as locked",
        profile_count - customers.count(),
        profile_count,
    )
    return customers


def flatten_profile_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each profile's goals and model update date into columns for segmentation."""
    return profile_goals(Sources(spark, data_dir).profiles)


def parse_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source, payment method, promotion, authorization and note from each row's log."""
    return parse_log_metadata(Sources(spark, data_dir).ledger)


def quarantine_invalid_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected ledger rows separately, and return the rejected rows for repair."""
    ledger = Sources(spark, data_dir).ledger
    output_dir = output_dir or new_folder(spark, "quarantine")
    write_export(valid_lines(ledger), output_dir, "valid_lines", "parquet")
    rejected = rejected_lines(ledger)
    path = write_export(rejected, output_dir, "quarantine", "parquet")
    return read_export(spark, path, rejected.schema).select(
        "row_id", "order_id", "order_date", "customer_id", "reason"
    )


def build_master(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Join valid order lines to the customer and product dimensions, and log null counts."""
    sources = Sources(spark, data_dir, date_formats)
    observation = Observation()
    dimensions = customer_dimension(sources.profiles), product_dimension(
        sources.catalog
    )
    master = build_master_table(
        repartition_if_small(sources.ledger, "row_id"), *dimensions
    )
    null_counts = (
        count_if(col(name).isNull()).alias(name) for name in quality.NULL_CHECK_COLUMNS
    )
    materialized = materialize(
        master.observe(observation, count("*").alias("rows"), *null_counts), "master"
    )
    counts = observation.get
    for name in quality.NULL_CHECK_COLUMNS:
        log.info("%s is null in %d of %d rows", name, counts[name], counts["rows"])
    return materialized


def raw_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw ledger with region, channel, tier and return rate from all profiles."""
    sources = Sources(spark, data_dir)
    return join_customers(sources.ledger, raw_customers(sources.profiles))


def join_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts for the key customer and product attributes in the master table."""
    sources = Sources(spark, data_dir)
    customers = unlocked_customers(sources.profiles, "acq_channel", "loyalty_tier")
    products = product_dimension(sources.catalog)
    return quality.null_counts(build_master_table(sources.ledger, customers, products))


def attribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by attribution outcome, showing what the channel reports omit and why."""
    sources = Sources(spark, data_dir)
    return quality.attribution_outcomes(valid_lines(sources.ledger), sources.profiles)


def resent_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate lines overstate each month's revenue and margin."""
    return quality.duplicate_line_summary(Sources(spark, data_dir).ledger)


def dropped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, dropped and output row counts for each source's cleaning step."""
    sources = Sources(spark, data_dir)
    return quality.source_audit(sources, unlocked_customers(sources.profiles))


def export_master_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Export the full master table as CSV, and read back selected columns for verification.

    ``compression`` is gzip or none. By default the files are compressed if the ledger is large.
    """
    return _export(Sources(spark, data_dir), output_dir, "csv", compression)


def export_master_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Export the full master table as JSON Lines, and read back selected columns for verification.

    ``compression`` is gzip or none. By default the files are compressed if the ledger is large.
    """
    return _export(Sources(spark, data_dir), output_dir, "json", compression)
