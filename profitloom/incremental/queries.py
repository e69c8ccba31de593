"""Jobs that backfill or restate a stored master table and report the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profitloom.incremental import backfill
from profitloom.incremental.master import StoredMaster
from profitloom.incremental.restatement import RestatedMaster, get_latest_profiles
from profitloom.master.ledger import rejected_lines
from profitloom.master.profiles import customer_dimension
from profitloom.products.catalog import product_dimension
from profitloom.sources import Sources
from profitloom.sources.file_sets import skip_bad_files
from profitloom.sources.keyed_json import explode_entries
from profitloom.storage.sinks import write_export
from profitloom.storage.workspace import materialize, new_folder, temporary_tables


def backfill_misdated_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = tuple(backfill.NAMED_FORMATS),
) -> DataFrame:
    """Backfill rejected lines that use alternative date formats, and quarantine the rest.

    The master table in ``output_dir`` is created or refreshed first. The first matching format is
    used, and lines that are already stored are left unchanged.
    """
    output_dir = output_dir or new_folder(spark, "stored-master")
    sources = Sources(spark, data_dir)
    table = StoredMaster(spark, output_dir)
    with temporary_tables(spark) as persist:
        customers_df = materialize(customer_dimension(sources.profiles), "customers")
        products_df = product_dimension(sources.catalog)
        ledger_df = table.catch_up(sources, customers_df, products_df)
        rejected_df = persist(
            backfill.with_recovered_dates(rejected_lines(ledger_df), date_formats),
            "rejects",
        )
        table.add_missing(
            backfill.build_recovered_master_rows(rejected_df, customers_df, products_df)
        )
    invalid_df = rejected_df.filter("date_format IS NULL").drop(
        "date_format", "recovered_date"
    )
    write_export(invalid_df, output_dir, "quarantine", "parquet")
    return backfill.build_recovery_report(rejected_df, table.read())


def restate_master_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all profile exports to a stored master table, and report channel revenue changes."""
    output_dir = output_dir or new_folder(spark, "restated-master")
    sources = Sources(spark, data_dir)
    table = RestatedMaster(spark, output_dir)
    with temporary_tables(spark):
        if table.is_new():
            products_df = product_dimension(sources.catalog)
            table.store(
                sources.ledger, customer_dimension(sources.profiles), products_df
            )
        entries_df = explode_entries(sources.profile_exports)
        entries_df = skip_bad_files(entries_df, "profile_exports", output_dir)
        table.restate(
            customer_dimension(get_latest_profiles(sources.profiles, entries_df))
        )
    return table.changes()
