"""Incremental loading of the master table from the ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
)

from profitloom.functions.numbers import total
from profitloom.master.table import build_master_table
from profitloom.operators.columns import small_frame
from profitloom.operators.joins import lookup
from profitloom.operators.ranking import rank_all
from profitloom.sources import Sources
from profitloom.sources.schemas import LEDGER
from profitloom.sources.sqlite import global_row_number
from profitloom.storage.files import create_marker, exists, join_path, list_names
from profitloom.storage.state import StateTable
from profitloom.storage.workspace import ZSTD_OPTIONS, materialize

log = logging.getLogger(__name__)


def _get_high_water_marks(progress: DataFrame) -> DataFrame:
    return progress.groupBy("source_file", "file_no").agg(
        F.max("loaded").alias("loaded")
    )


class StoredMaster:
    """Master table in plain Parquet, partitioned as ``rows/order_month=YYYY-MM/load_id=N``.

    A load adds partitions only for the months it has rows for. Rewriting a load overwrites only
    its own partitions, so writes are idempotent and an interrupted run is safe to resume.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = join_path(path, "rows")
        self._schema = join_path(path, "schema")
        self._progress = join_path(path, "progress")
        self._files = StateTable(
            spark, join_path(path, "files"), _get_high_water_marks, max_changes=0
        )

    def read(self) -> DataFrame:
        """Read all stored rows, each with the ``load_id`` that added it."""
        schema_df = self._spark.read.parquet(self._schema)
        return (
            self._spark.read.schema(schema_df.schema)
            .parquet(self._rows)
            .select(*schema_df.columns)
        )

    def monthly_growth(self) -> DataFrame:
        """Return initial and incremental row counts per month, with totals for reconciliation."""
        return (
            self.read()
            .groupBy("order_month")
            .agg(
                count_if(col("load_id") == 0).alias("initial_rows"),
                count_if(col("load_id") > 0).alias("added_rows"),
                count("*").alias("total_rows"),
                total("line_revenue").alias("total_revenue"),
                total("line_margin").alias("total_margin"),
            )
        )

    def write_load(self, master: DataFrame, load_id: int) -> None:
        """Write master rows as a single load."""
        load_df = master.withColumn("load_id", lit(load_id).cast("bigint"))
        if not exists(self._spark, self._rows):
            # Write an empty copy so that the schema is available even when the table has no rows.
            load_df.limit(0).write.parquet(self._schema, mode="append")
        writer = load_df.write.options(partitionOverwriteMode="dynamic", **ZSTD_OPTIONS)
        writer.parquet(
            self._rows, mode="overwrite", partitionBy=["order_month", "load_id"]
        )

    def refresh(
        self, ledger: DataFrame, customers_df: DataFrame, products_df: DataFrame
    ) -> bool:
        """Load ledger rows above the ``row_id`` high-water mark, and return whether there were any.

        Row ids increase in arrival order, so predicate pushdown lets Parquet skip older data.
        """
        load_id, high_water_mark = self._next_load()
        if high_water_mark is not None:
            ledger = ledger.filter(col("row_id") > high_water_mark)
        max_row_id = ledger.agg(F.max("row_id")).first()[0]
        new_rows_df = ledger.filter(col("row_id") <= lit(max_row_id))
        if max_row_id is not None or not load_id:
            self.write_load(
                build_master_table(new_rows_df, customers_df, products_df), load_id
            )
        if max_row_id is None:
            log.info("The master table is up to date")
            return False
        self._mark(load_id, max_row_id)
        return True

    def catch_up(
        self, sources: Sources, customers_df: DataFrame, products_df: DataFrame
    ) -> DataFrame:
        """Refresh from an input directory, and return its ledger with this table's row ids."""
        if (ledger := sources.ledger_by_file) is None:
            self.refresh(sources.ledger, customers_df, products_df)
            return sources.ledger
        return self._refresh_by_file(ledger, customers_df, products_df)

    def add_missing(self, master: DataFrame) -> bool:
        """Backfill master rows for lines that a refresh skipped, unless they are already stored."""
        load_id, high_water_mark = self._next_load()
        existing_df = self.read().filter(col("load_id") < load_id)
        missing_df = materialize(
            master.join(existing_df, "row_id", "anti"), "missing-rows"
        )
        if missing_df.isEmpty():
            return False
        self.write_load(missing_df, load_id)
        self._mark(load_id, high_water_mark)
        return True

    def _next_load(self) -> tuple[int, int | None]:
        """Return the next load id and the ``row_id`` high-water mark of the last `refresh`."""
        if not (markers := list_names(self._spark, self._progress)):
            return 0, None
        last_load_id, high_water_mark = markers[-1].split("_")
        return int(last_load_id) + 1, int(high_water_mark) if high_water_mark else None

    def _mark(self, load_id: int, high_water_mark: int | None) -> None:
        marker_name = (
            f"{load_id:012d}_{'' if high_water_mark is None else high_water_mark}"
        )
        create_marker(self._spark, join_path(self._progress, marker_name))
        log.info("Load %d is in the master table", load_id)

    def _refresh_by_file(
        self, ledger: DataFrame, customers_df: DataFrame, products_df: DataFrame
    ) -> DataFrame:
        """Refresh using a high-water mark per database file, since the files grow independently.

        A missing ``row_id`` is generated from the row's position and its file number, which is
        assigned when the file is first seen and never changes.
        """
        load_id, high_water_mark = self._next_load()
        progress_df = materialize(self._file_progress(ledger, load_id), "ledger-files")
        joined_df = lookup(ledger, progress_df, "source_file", spread_by=["source_row"])
        surrogate_id = global_row_number(col("file_no"), col("source_row"))
        joined_df = joined_df.withColumn("row_id", coalesce("row_id", surrogate_id))
        has_new_rows = not progress_df.filter(
            "loaded_before IS NULL OR loaded > loaded_before"
        ).isEmpty()
        if has_new_rows or not load_id:
            new_rows_df = joined_df.filter(
                "loaded_before IS NULL OR source_row > loaded_before"
            )
            self.write_load(
                build_master_table(
                    LEDGER.conform(new_rows_df), customers_df, products_df
                ),
                load_id,
            )
        if has_new_rows:
            self._files.merge(progress_df.drop("loaded_before"), load_id)
            self._mark(load_id, high_water_mark)
        return LEDGER.conform(joined_df)

    def _file_progress(self, ledger: DataFrame, load_id: int) -> DataFrame:
        """Return each file's number and its high-water marks before and after this load."""
        known_files_df = small_frame(
            self._spark, [], "source_file string, file_no bigint, loaded bigint"
        )
        if (state_df := self._files.before(load_id)) is not None:
            known_files_df = _get_high_water_marks(state_df)
        current_files_df = ledger.groupBy("source_file").agg(
            F.max("source_row").alias("newest")
        )
        # Files are never removed from the state, so ranking known ones first keeps numbers stable.
        sort_keys = [asc_nulls_last("file_no"), "source_file"]
        return rank_all(
            known_files_df.join(current_files_df, "source_file", "full"),
            sort_keys,
            "place",
        ).rows.select(
            "source_file",
            col("place").alias("file_no"),
            greatest("loaded", "newest").alias("loaded"),
            col("loaded").alias("loaded_before"),
        )
