"""Incremental jobs that merge an input directory into a stored table and return its contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.incremental.master import StoredMaster
from profitloom.incremental.profiles import StoredProfiles
from profitloom.incremental.retention import StoredRetention
from profitloom.master.ledger import valid_lines
from profitloom.master.profiles import customer_dimension
from profitloom.products.catalog import product_dimension
from profitloom.sources import Sources
from profitloom.storage.workspace import temporary_tables


def refresh_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    assumptions: Assumptions = DEFAULTS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Append the ledger rows that arrived since the last run to the stored master table."""
    sources = Sources(spark, data_dir, date_formats)
    table = StoredMaster(spark, output_dir)
    products_df = product_dimension(sources.catalog, assumptions)
    with temporary_tables(spark):
        table.catch_up(sources, customer_dimension(sources.profiles), products_df)
    return table.read()


def update_retention(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Apply a batch of ledger rows, including late-arriving ones, to the stored retention table."""
    table = StoredRetention(spark, output_dir)
    table.apply(valid_lines(Sources(spark, data_dir).ledger))
    return table.read()


def merge_profiles(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert profile exports into the stored customer table, creating it on the first run."""
    sources = Sources(spark, data_dir)
    table = StoredProfiles(spark, output_dir)
    if table.is_new():
        table.store_originals(sources.profiles)
    table.merge_exports(sources.profile_exports)
    return table.read()
