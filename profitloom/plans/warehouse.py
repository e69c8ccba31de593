"""Pipeline that loads the raw sources into warehouse tables for analysts to query with SQL."""

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from profitloom.master.profiles import raw_customers
from profitloom.master.table import join_customers
from profitloom.operators.columns import small_frame
from profitloom.operators.concurrency import run_concurrently
from profitloom.sources import Sources
from profitloom.storage.files import join_path
from profitloom.storage.workspace import new_folder

DEFAULT_WAREHOUSE = "profitloom_warehouse"


def _ensure_warehouse(spark: SparkSession, warehouse: str, location: str) -> str:
    """Create the warehouse schema at ``location`` if missing, and return its actual location."""
    if not re.fullmatch(r"\w+", warehouse, re.ASCII):
        raise ValueError(
            f"A warehouse name is letters, digits and underscores: {warehouse!r}"
        )
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{warehouse}` LOCATION '{escaped}'")
    return unquote(spark.catalog.getDatabase(warehouse).locationUri)


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str = DEFAULT_WAREHOUSE,
    output_dir: str | None = None,
) -> DataFrame:
    """Create or replace five raw tables and the enriched ledger, and return their row counts.

    Data files are written to ``output_dir``, which defaults to the warehouse location.
    """
    sources = Sources(spark, data_dir)
    raw_tables = {
        "raw_transactions": sources.ledger,
        "raw_customers": raw_customers(sources.profiles),
        "raw_pnl": sources.pnl,
        "raw_sku_summary": sources.catalog,
        "raw_marketing_spend": sources.spend,
    }
    location = _ensure_warehouse(
        spark, warehouse, output_dir or new_folder(spark, warehouse)
    )

    def overwrite_table(name: str, df: DataFrame) -> tuple[str, int]:
        # Use an explicit path so that files left by an interrupted load don't block the write.
        path = join_path(output_dir or location, name)
        df.write.saveAsTable(f"{warehouse}.{name}", "parquet", "overwrite", path=path)
        return name, spark.table(f"{warehouse}.{name}").count()

    row_counts = run_concurrently(
        spark, [partial(overwrite_table, *table) for table in raw_tables.items()]
    )
    enriched = join_customers(
        spark.table(f"{warehouse}.raw_transactions"),
        spark.table(f"{warehouse}.raw_customers"),
    )
    row_counts.append(overwrite_table("master_transactions_enriched", enriched))
    return small_frame(spark, row_counts, "table_name string, row_count bigint")
