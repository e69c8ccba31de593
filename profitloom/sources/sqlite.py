"""Parallel scans of large SQLite files, without a server or a JDBC jar."""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    exists,
    lit,
    shiftleft,
    size,
    substring_index,
)

from profitloom.errors import SchemaError
from profitloom.operators.joins import lookup
from profitloom.operators.ranking import rank_all
from profitloom.sources.decoders import databases
from profitloom.sources.file_sets import decode_rows, reject_empty_files
from profitloom.sources.schemas import LEDGER, LEDGER_DATABASE_TABLE
from profitloom.storage.files import hadoop_path
from profitloom.storage.workspace import materialize

LAYOUT_TYPE = "array<struct<name: string, columns: array<string>>>"
ROWS_PER_TASK = 500_000

# Low bits reserved for the row number. The high bits hold the file number, to avoid collisions.
_ROW_NUMBER_BITS = 44


def global_row_number(file_no: Column, row_no: Column) -> Column:
    """Pack a 1-based file number and a row number into an ID that is unique across files."""
    return shiftleft(file_no.cast("bigint") - 1, _ROW_NUMBER_BITS) + row_no


class DatabaseFiles:
    """A SQLite file, or a directory of SQLite files that are shards of one database.

    Files on a mount shared by all executors are read in place, split by rowid range. SQLite can't
    open a file in HDFS or an object store, so there each task loads one whole file of up to 2 GB.
    """

    def __init__(self, spark: SparkSession, path: str, in_place: bool = True):
        self._in_place = (
            in_place and hadoop_path(spark, path)[0].getUri().getScheme() == "file"
        )
        uri = col("_metadata.file_path")
        self._files = reject_empty_files(
            spark.read.load(path, "binaryFile"), path
        ).select(
            uri.alias("file_name"),
            (uri if self._in_place else col("content")).alias("database"),
        )

    @cached_property
    def layouts(self) -> DataFrame:
        """Each ``file_name`` with its ``tables``, or null if the file is not a valid database."""

        def read_file_layout(file_name: str, database: str | bytes) -> Iterator[tuple]:
            yield file_name, databases.read_layout(database)

        df = decode_rows(
            self._files, read_file_layout, f"file_name string, tables {LAYOUT_TYPE}"
        )
        return materialize(df, "layouts")

    @cached_property
    def _numbers(self) -> DataFrame:
        return rank_all(self.layouts.select("file_name"), ["file_name"], "file_no").rows

    def first_file_without(self, table: str, columns: list[str]) -> str | None:
        """Return the name of the first file missing the table or any of the columns, or None."""
        has_columns = exists(
            "tables",
            lambda layout: (layout["name"] == table)
            & (size(array_except(lit(columns), layout["columns"])) == 0),
        )
        mismatched_files = self.layouts.filter(~coalesce(has_columns, lit(False)))
        return mismatched_files.agg(F.min("file_name")).first()[0]

    def read(
        self, table: str, dtypes: dict[str, str], rows_per_task: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Read a table's columns and add a ``_row_no`` that is unique across files.

        ``dtypes`` maps each column name to string, bigint or double.
        """
        df = self._rows(table, dtypes, rows_per_task)
        row_no = global_row_number(col("_file_no"), col("_row_no"))
        return df.withColumn("_row_no", row_no).drop("_file_no")

    def _rows(
        self, table: str, dtypes: dict[str, str], rows_per_task: int
    ) -> DataFrame:
        if file_name := self.first_file_without(table, list(dtypes)):
            raise SchemaError(
                f"{file_name} has no table {table} with columns {', '.join(dtypes)}"
            )

        def plan_ranges(file_no: int, database: str | bytes) -> Iterator[tuple]:
            for bounds in databases.rowid_ranges(database, table, rows_per_task):
                yield file_no, database, *bounds

        def read_range(
            file_no: int, database: str | bytes, first: int, last: int
        ) -> Iterator[tuple]:
            for row in databases.read_typed_rows(database, table, dtypes, first, last):
                yield file_no, *row

        def read_whole_file(file_no: int, database: bytes) -> Iterator[tuple]:
            for task in plan_ranges(file_no, database):
                yield from read_range(*task)

        files = self._files.join(self._numbers, "file_name", "left").select(
            "file_no", "database"
        )
        ddl = ", ".join(
            f"`{name.replace('`', '``')}` {dtype}" for name, dtype in dtypes.items()
        )
        schema = f"_file_no bigint, _row_no bigint, {ddl}"
        if self._in_place:
            ranges_schema = "file_no bigint, database string, first bigint, last bigint"
            ranges = materialize(
                decode_rows(files, plan_ranges, ranges_schema), "row-ranges"
            )
            tasks = ranges.repartitionByRange(
                max(1, ranges.count()), "file_no", "first"
            )
            return decode_rows(tasks, read_range, schema)
        return decode_rows(files, read_whole_file, schema)

    def read_ledger(
        self, table: str = LEDGER_DATABASE_TABLE, rows_per_task: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Read the order ledger, deriving ``row_id`` from SQLite's rowid if any file lacks it."""
        dtypes = {field.header: field.kind for field in LEDGER.fields}
        if self.first_file_without(table, ["row_id"]):
            df = self.read(table, dtypes, rows_per_task).withColumnRenamed(
                "_row_no", "row_id"
            )
        else:
            df = self.read(table, {"row_id": "bigint", **dtypes}, rows_per_task)
        return LEDGER.conform(df)

    def ledger_by_file(self, table: str = LEDGER_DATABASE_TABLE) -> DataFrame:
        """Read the ledger with ``source_file`` and a ``source_row`` that increases within a file.

        Unlike the IDs that `read_ledger` generates, these are stable when new files are added.
        ``row_id`` is null unless every file has that column.
        """
        dtypes = {field.header: field.kind for field in LEDGER.fields}
        if self.first_file_without(table, ["row_id"]):
            df = self._rows(table, dtypes, ROWS_PER_TASK).withColumn(
                "row_id", lit(None)
            )
        else:
            df = self._rows(table, {"row_id": "bigint", **dtypes}, ROWS_PER_TASK)
        source_file = substring_index("file_name", "/", -1).alias("source_file")
        file_names = self._numbers.select(col("file_no").alias("_file_no"), source_file)
        df = materialize(
            df.withColumn("row_id", col("row_id").cast("bigint")), "ledger-rows"
        )
        joined = lookup(df, file_names, "_file_no", spread_by=["_row_no"])
        with_lineage = joined.withColumn("source_row", coalesce("row_id", "_row_no"))
        return LEDGER.conform(with_lineage, keep=["source_file", "source_row"])
