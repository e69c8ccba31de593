"""Readers for CSV tables with a header and for the headerless shift log."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
)

from profitloom.functions.numbers import to_number, to_whole_number
from profitloom.functions.text import marker_to_null, strip, strip_to_null
from profitloom.operators.columns import with_column_evaluated_once
from profitloom.operators.ranking import rank_all
from profitloom.sources.schemas import SHIFT_LOG, Table
from profitloom.storage.sinks import CSV_DIALECT, KEEP_EMPTY_STRING_OPTIONS

# Shift log fields in positional order, mapped to their parsers.
_SHIFT_FIELDS = {
    "ops_month": strip_to_null,
    "supervisor": strip_to_null,
    "labor_cost": to_whole_number,
    "warehouse_rent": to_whole_number,
    "orders_processed": to_whole_number,
    "incidents": to_whole_number,
    "error_rate": to_number,
    "avg_pick_time_min": to_number,
    "avg_pack_time_min": to_number,
}


def _with_file_order_index(scan: DataFrame, index_column: str) -> DataFrame:
    """Add a row index to a file scan, ordered by file path and then position within the file."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return rank_all(
        scan.withColumn("_place", sort_key), ["_place"], index_column
    ).rows.drop("_place")


def read_csv_table(
    spark: SparkSession, path: str, table: Table, verbatim_columns: Collection[str] = ()
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using the table's schema.

    Missing-value markers become null, except in ``verbatim_columns``, which hold keys.
    Values may span lines, so files are not splittable and reads are parallelized by file.
    """
    scan = spark.read.options(**CSV_DIALECT, **KEEP_EMPTY_STRING_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False
    )
    if table.position and table.position not in scan.columns:
        scan = _with_file_order_index(scan, table.position)
    string_columns = {
        field.name for field in table.fields if field.kind == "string"
    } - set(verbatim_columns)
    return table.conform(scan).withColumns(
        {name: marker_to_null(name) for name in string_columns}
    )


def read_shift_log(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``line_no`` and ``raw_line``."""
    lines = _with_file_order_index(spark.read.text(path), SHIFT_LOG.position)
    return SHIFT_LOG.conform(lines.withColumnRenamed("value", "raw_line"))


def parse_shift_lines(shift_log: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse each ``~``-delimited line into typed fields and a ``line_status``.

    Missing trailing fields are null. If a line has too many fields, all of them are set to null
    because any could be misaligned.
    """
    lines = shift_log if keep_blank else shift_log.filter(strip("raw_line") != "")
    lines = with_column_evaluated_once(lines, "fields", split("raw_line", "~"))
    field_count_diff = size("fields") - len(_SHIFT_FIELDS)
    status = (
        when(field_count_diff > 0, "long")
        .when(field_count_diff < 0, "short")
        .otherwise("ok")
    )
    valid_fields = when(field_count_diff <= 0, col("fields"))
    return lines.select(
        "line_no",
        status.alias("line_status"),
        *(
            parse(get(valid_fields, position)).alias(name)
            for position, (name, parse) in enumerate(_SHIFT_FIELDS.items())
        ),
    )
