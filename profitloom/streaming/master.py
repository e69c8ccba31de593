"""Streaming ingestion into the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitloom.incremental.master import StoredMaster
from profitloom.master.ledger import rejected_lines
from profitloom.master.table import PRODUCT_COLUMNS, build_master_table
from profitloom.storage.files import join_path
from profitloom.storage.workspace import ZSTD_OPTIONS, materialize
from profitloom.streaming.feed import LedgerFeed


class LiveMaster:
    """Appends valid lines to a stored master table exactly once, and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._master = StoredMaster(spark, join_path(path, "master"))
        self._quarantine = join_path(path, "quarantine")

    def start(
        self, feed: LedgerFeed, customers: DataFrame, products: DataFrame
    ) -> StreamingQuery:
        """Start or resume the query. Dimensions are refreshed only on restart."""
        # Compress the dimensions: exceeding the broadcast threshold shuffles every incoming line.
        customers = materialize(customers, "customers", **ZSTD_OPTIONS)
        products = products.select("product_id", *PRODUCT_COLUMNS)
        products = materialize(products, "products", **ZSTD_OPTIONS)

        def write_batch(ledger: DataFrame, batch_id: int) -> None:
            self._master.write_load(
                build_master_table(ledger, customers, products), batch_id
            )
            quarantine_path = join_path(self._quarantine, f"load_id={batch_id}")
            rejected_lines(ledger).write.parquet(quarantine_path, mode="overwrite")

        return feed.start(feed.stream(), write_batch, self._path)

    def read(self) -> DataFrame:
        """Return the master table rows ingested so far."""
        return self._master.read()

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined ledger rows, each with its rejection ``reason``."""
        return self._spark.read.parquet(self._quarantine)
