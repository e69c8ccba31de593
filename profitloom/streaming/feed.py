"""The ledger's streaming file source and the setup of queries that consume it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from profitloom.session import session_settings
from profitloom.sources.schemas import LEDGER
from profitloom.storage.files import join_path

FILES_PER_BATCH = 1_000

# By default Spark ignores files a week older than the newest one, which could skip a backfill.
_MAX_FILE_AGE = "36500d"

# Unbounded state outgrows the heap, so use RocksDB unless the session configures a state store.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LedgerFeed:
    """A streaming source over a landing directory of Parquet files with new ledger rows.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs indefinitely. Without one, it
    processes the available files, ``files_per_batch`` at a time, and stops.

    ``state_partitions`` is fixed permanently when a job first starts, so size it for the state's
    expected growth. It defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = FILES_PER_BATCH
    interval: str | None = None
    state_partitions: int | None = None

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each file once."""
        reader = self.spark.readStream.schema(LEDGER.ddl).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(
        self,
        updates: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        path: str,
    ) -> StreamingQuery:
        """Start a query that passes each batch to ``write_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            updates.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        session_conf = self.spark.conf.getAll
        settings = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if name not in session_conf
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts, so they can be restored afterwards.
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=join_path(path, "checkpoint"))
