"""Readers for workbooks and small CSV files whose column order varies from file to file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from profitloom.functions.dates import month_prefix
from profitloom.functions.numbers import to_number, total
from profitloom.functions.text import strip_to_null
from profitloom.operators.ranking import rank_all
from profitloom.operators.sizing import repartition_if_small
from profitloom.sources.decoders.sheets import named_cells
from profitloom.sources.file_sets import (
    decode_rows,
    fail_on_bad_files,
    read_files,
    reject_empty_files,
)
from profitloom.sources.schemas import SPEND, Table


def read_sheet_rows(files: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Read the given columns as strings, along with ``file_name``, ``problem`` and ``row_no``.

    Files ending in ``.xlsx`` are read as workbooks (first sheet only), and all others as CSV.
    """
    columns_ddl = ", ".join(f"`{header}` string" for header in headers)
    return decode_rows(
        repartition_if_small(files.select("file_name", "file_bytes"), "file_name"),
        partial(named_cells, headers=list(headers)),
        f"file_name string, problem string, row_no bigint, {columns_ddl}",
    )


def read_workbook_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a workbook, or a directory of workbooks, and conform it to the table's schema."""
    files = reject_empty_files(read_files(spark, path), path)
    df = fail_on_bad_files(read_sheet_rows(files, table.headers))
    if table.position:
        df = rank_all(df, ["file_name", "row_no"], table.position).rows
    return table.conform(df)


def spend_per_file(files: DataFrame) -> DataFrame:
    """Sum spend by agency file, month and channel. Bad files keep their ``problem`` row."""
    entries = read_sheet_rows(files, SPEND.headers).select(
        "file_name",
        "problem",
        month_prefix(strip_to_null("Month")).alias("spend_month"),
        strip_to_null("Channel").alias("channel"),
        to_number("AdSpend").alias("ad_spend"),
    )
    has_group_keys = col("spend_month").isNotNull() & col("channel").isNotNull()
    return (
        entries.filter(has_group_keys | col("problem").isNotNull())
        .groupBy("file_name", "problem", "spend_month", "channel")
        .agg(count("*").alias("entries"), total("ad_spend").alias("spend"))
    )
