"""Backfill of order lines that were rejected during cleaning because of their date format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline_outer,
    lit,
    regexp_replace,
    struct,
    when,
)

from profitloom.functions.dates import try_parse_timestamp
from profitloom.functions.numbers import or_zero
from profitloom.functions.text import strip
from profitloom.master.table import build_master_table
from profitloom.sources.schemas import LEDGER

_SLASH_DATE_PATTERN = r"\A(\d\d)/(\d\d)/((?!0000)\d{4})( \d\d:\d\d:\d\d)?\z"

# Maps each format name to a regex and the replacement that rewrites a match as an ISO date.
NAMED_FORMATS = {
    "month_first": (_SLASH_DATE_PATTERN, "$3-$1-$2$4"),
    "day_first": (_SLASH_DATE_PATTERN, "$3-$2-$1$4"),
    "fractional": (r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\.\d{1,6}\z", "$0"),
}


def _parse_date_with_format(date_format: str) -> Column:
    if date_format not in NAMED_FORMATS:
        return try_parse_timestamp("order_date", date_format)
    text, (pattern, replacement) = strip("order_date"), NAMED_FORMATS[date_format]
    iso_text = when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
    return iso_text.try_cast("timestamp_ntz")


def with_recovered_dates(
    rejected_df: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Add the first matching ``date_format`` and the parsed ``recovered_date`` to rejected lines.

    Each format is a key of `NAMED_FORMATS` or a Spark datetime pattern. Both columns are null for
    lines that remain invalid.
    """
    first_match = lit(None).cast(
        "struct<date_format: string, recovered_date: timestamp_ntz>"
    )
    for fmt in reversed(date_formats):
        parsed_date = when(
            col("reason") == "unreadable_date", _parse_date_with_format(fmt)
        )
        candidate = struct(
            lit(fmt).alias("date_format"), parsed_date.alias("recovered_date")
        )
        first_match = when(parsed_date.isNotNull(), candidate).otherwise(first_match)
    return rejected_df.select("*", inline_outer(array(first_match)))


def build_recovered_master_rows(
    lines_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build master rows for the lines whose date was recovered by `with_recovered_dates`."""
    iso_date = col("recovered_date").cast("date").cast("string")
    ledger_df = LEDGER.conform(
        lines_df.withColumn("order_date", iso_date), keep=["recovered_date"]
    )
    master_df = build_master_table(ledger_df, customers_df, products_df)
    return master_df.withColumn("order_date", col("recovered_date")).drop(
        "recovered_date"
    )


def build_recovery_report(lines_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Report the backfill result and master row count for each line that has a customer id."""
    misdated_df = lines_df.filter(col("customer_id").isNotNull())
    master_matches = master_df.join(misdated_df, "row_id", "semi").groupBy("row_id")
    master_matches = master_matches.agg(
        count("*").alias("master_rows"), F.min("acq_channel").alias("acq_channel")
    )
    return misdated_df.join(master_matches, "row_id", "left").select(
        "row_id",
        col("order_date").alias("raw_date"),
        "date_format",
        col("recovered_date").alias("order_date"),
        or_zero("master_rows").alias("master_rows"),
        "acq_channel",
    )
