"""Jobs that parse raw files into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from profitloom.master.profiles import raw_customers
from profitloom.sources import Sources, discovery
from profitloom.sources.delimited import parse_shift_lines
from profitloom.sources.file_sets import skip_bad_files
from profitloom.sources.keyed_json import latest_entries, explode_entries
from profitloom.sources.spreadsheets import spend_per_file


def scan_delimited_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the warehouse shift log into typed records, flagging malformed lines."""
    return parse_shift_lines(Sources(spark, data_dir).shift_log)


def scan_keyed_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one flattened row per export file and profile key; report unreadable files."""
    entries = explode_entries(
        Sources(spark, data_dir).profile_exports.drop("exported_at")
    )
    flattened = raw_customers(
        entries, keep=["file_name", "problem", "profile_key", "entry_no"]
    )
    deduplicated = latest_entries(
        flattened, ["file_name", "problem", "profile_key"], ["entry_no"]
    )
    return skip_bad_files(deduplicated.drop("entry_no"), "profile_exports", output_dir)


def scan_spend_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum spend in agency workbooks and CSV files by month and channel; report bad files."""
    spend = spend_per_file(Sources(spark, data_dir).spend_files)
    return skip_bad_files(spend, "spend_files", output_dir)


def shop_catalog_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the tables and columns of each shop database; report unreadable files."""
    layouts = discovery.with_layouts(Sources(spark, data_dir).shop_databases)
    return skip_bad_files(discovery.list_columns(layouts), "shop_layouts", output_dir)


def discover_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely order table and its column roles for each shop database."""
    layouts = discovery.with_layouts(Sources(spark, data_dir).shop_databases)
    return discovery.choose_order_tables(layouts.drop("file_bytes"))


def shop_purchase_behavior(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute customer totals from shop databases of any schema; report skipped files and why."""
    totals = discovery.shop_buyer_totals(Sources(spark, data_dir).shop_databases)
    return skip_bad_files(totals, "shop_databases", output_dir)
