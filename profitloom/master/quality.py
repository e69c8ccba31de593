"""Data quality checks for rows dropped during cleaning and nulls left by the master table joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from profitloom.functions.identifiers import customer_id_of_key, normalize_customer_id
from profitloom.functions.numbers import percent, total
from profitloom.functions.text import strip
from profitloom.master.ledger import lines_with_digest, rejection_reason
from profitloom.master.profiles import buyer_ids
from profitloom.operators.joins import with_scalars
from profitloom.sources import Sources, schemas
from profitloom.sources.delimited import parse_shift_lines
from profitloom.sources.keyed_json import flatten_profiles

# Two columns from each dimension; a null means an unmatched join key or a missing source value.
NULL_CHECK_COLUMNS = (
    "acq_channel",
    "loyalty_tier",
    "gross_margin_pct",
    "inventory_cost_burden",
)


def null_counts(
    master: DataFrame, columns: Sequence[str] = NULL_CHECK_COLUMNS
) -> DataFrame:
    """Count nulls per column in a single pass, skipping columns not in the master table."""
    existing_columns = [name for name in columns if name in master.columns]
    counts = master.agg(
        count("*").alias("master_rows"),
        *(count_if(col(name).isNull()).alias(name) for name in existing_columns),
    )
    return counts.unpivot(
        "master_rows", existing_columns, "column_name", "null_count"
    ).select(
        "column_name",
        "null_count",
        "master_rows",
        percent("null_count", "master_rows").alias("null_pct"),
    )


def _filter_audit(
    table: schemas.Table, df: DataFrame, drop_condition: Column
) -> DataFrame:
    """Return the audit row for a source that is cleaned by filtering rows."""
    counts = df.agg(
        count("*").alias("rows_in"), count_if(drop_condition).alias("rows_dropped")
    )
    rows_out = col("rows_in") - col("rows_dropped")
    return counts.select(
        lit(table.name).alias("source_table"), "*", rows_out.alias("rows_out")
    )


def _grouping_audit(table: schemas.Table, keys: DataFrame) -> DataFrame:
    """Return the audit row for a source aggregated by ``keys``; any null key drops the row."""
    has_all_keys = reduce(
        Column.__and__, (col(name).isNotNull() for name in keys.columns)
    )
    groups = keys.groupBy(*keys.columns).count()
    return groups.agg(
        lit(table.name).alias("source_table"),
        total("count").alias("rows_in"),
        total(when(~has_all_keys, col("count"))).alias("rows_dropped"),
        count_if(has_all_keys).alias("rows_out"),
    )


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """Count the ledger's input, invalid and output rows. Scans only two columns."""
    return _filter_audit(schemas.LEDGER, ledger, rejection_reason().isNotNull())


def _profile_audit(profiles: DataFrame, customers: DataFrame) -> DataFrame:
    input_count = profiles.agg(count("*").alias("rows_in"))
    return with_scalars(
        input_count, customers.agg(count("*").alias("rows_out"))
    ).select(
        lit(schemas.PROFILES.name).alias("source_table"),
        "rows_in",
        (col("rows_in") - col("rows_out")).alias("rows_dropped"),
        "rows_out",
    )


def source_audit(sources: Sources, customers: DataFrame) -> DataFrame:
    """Count input, dropped and output rows for the cleaning step of each of the seven sources.

    ``customers`` holds the unlocked profiles; pass a materialized copy to avoid reparsing them.
    """
    shifts = parse_shift_lines(sources.shift_log, keep_blank=True)
    spend_keys = (strip(name).alias(name) for name in ("spend_month", "channel"))
    audits = [
        ledger_audit(sources.ledger),
        _profile_audit(sources.profiles, customers),
        _filter_audit(schemas.CATALOG, sources.catalog, lit(False)),
        _grouping_audit(schemas.PNL, sources.pnl.select("pnl_month")),
        _grouping_audit(schemas.SHIFT_LOG, shifts.select("ops_month")),
        _grouping_audit(schemas.SPEND, sources.spend.select(*spend_keys)),
        _filter_audit(schemas.RATE_CARD, sources.rate_card, lit(False)),
    ]
    return reduce(DataFrame.unionByName, audits)


def attribution_outcomes(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate customer id counts, line counts and revenue by channel attribution outcome.

    ``other_spelling`` marks recoverable ids, which match a profile once normalized.
    """
    flattened = flatten_profiles(profiles, "acq_channel", "is_locked")
    is_unlocked = ~col("is_locked")
    status_by_exact_id = flattened.groupBy(
        customer_id_of_key("profile_key").alias("customer_id")
    ).agg(
        bool_or(is_unlocked).alias("unlocked"),
        bool_or(is_unlocked & col("acq_channel").isNotNull()).alias("attributed"),
    )
    normalized_ids = buyer_ids(profiles).toDF("buyer").distinct()
    outcome = (
        when(col("attributed"), "attributed")
        .when(col("unlocked"), "no_channel")
        .when(~col("unlocked"), "locked")
        .when(col("buyer").isNotNull(), "other_spelling")
        .otherwise("no_profile")
    )
    return (
        lines.groupBy("customer_id")
        .agg(count("*").alias("line_count"), F.sum("line_revenue").alias("revenue"))
        .join(status_by_exact_id, "customer_id", "left")
        .join(
            normalized_ids, normalize_customer_id("customer_id") == col("buyer"), "left"
        )
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("customer_ids"),
            F.sum("line_count").alias("line_count"),
            total("revenue").alias("revenue"),
        )
    )


def duplicate_line_summary(ledger: DataFrame) -> DataFrame:
    """Return monthly count, revenue and margin of duplicate valid lines, ignoring ``row_id``."""
    duplicate_count = col("count") - 1
    return (
        lines_with_digest(ledger)
        .groupBy("digest", "order_month", "line_revenue", "line_margin")
        .count()
        .groupBy("order_month")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(duplicate_count).alias("resent_lines"),
            total(duplicate_count * col("line_revenue")).alias("overstated_revenue"),
            total(duplicate_count * col("line_margin")).alias("overstated_margin"),
        )
    )
