"""DataFrames of whole files, one per row, that are decoded in parallel on the executors.

A bad file never fails a reader. Readers return one row for it with a non-null ``problem``, and
`skip_bad_files` writes those rows to a report.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profitloom.errors import SchemaError
from profitloom.operators.columns import small_frame
from profitloom.storage.sinks import write_export
from profitloom.storage.workspace import materialize, new_folder

log = logging.getLogger(__name__)

_ROWS_PER_BATCH = 5_000


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty file as a row of ``file_name``, ``file_bytes`` and ``modified_at``."""
    return spark.read.load(path, "binaryFile").select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def read_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_files`, but include zero-byte files, which Spark lists but does not read.

    Their ``modified_at`` is null.
    """
    files = read_files(spark, path)
    file_names = [(unquote(uri.rpartition("/")[2]),) for uri in files.inputFiles()]
    if len(file_names) == files.count():
        return files
    empty = small_frame(spark, file_names, "file_name string").exceptAll(
        files.select("file_name")
    )
    return files.unionByName(
        empty.withColumn("file_bytes", lit(b"")), allowMissingColumns=True
    )


def reject_empty_files(files: DataFrame, path: str) -> DataFrame:
    """Raise `SchemaError` if any input file is empty.

    Spark skips zero-byte files, so a failed upload would otherwise look like an empty table.
    """
    if empty_count := len(files.inputFiles()) - files.count():
        raise SchemaError(f"{empty_count} of the files at {path} have no content")
    return files


def decode_rows(
    df: DataFrame, decode: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``decode`` with each row's values and emit the resulting rows in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            row
            for batch in batches
            for values in zip(*batch.columns)
            for row in decode(*(value.as_py() for value in values))
        )
        while rows := list(islice(decoded, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(decode_batches, schema)


def skip_bad_files(
    decoded: DataFrame, source: str, output_dir: str | None
) -> DataFrame:
    """Return the good rows, and list the bad files in ``<source>_skipped.csv``.

    The decoded rows are stored first, so that every file is opened only once.
    """
    decoded = materialize(decoded, source)
    bad_files = decoded.where(col("problem").isNotNull()).select("file_name", "problem")
    output_dir = output_dir or new_folder(decoded.sparkSession, "report")
    report_path = write_export(bad_files, output_dir, f"{source}_skipped")
    if skipped_count := bad_files.count():
        log.warning(
            "%s: skipped %d files, listed in %s", source, skipped_count, report_path
        )
    return decoded.where(col("problem").isNull()).drop("problem")


def fail_on_bad_files(decoded: DataFrame) -> DataFrame:
    """Fail the job when it reads a bad file, naming it. Use for inputs that must be complete."""
    message = concat(lit("Cannot read "), "file_name", lit(": "), "problem")
    assertion = assert_true(col("problem").isNull(), message)
    return decoded.where(assertion.isNull()).drop("problem")
