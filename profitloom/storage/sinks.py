"""CSV and JSON exports that other tools can read back losslessly.

An export is a directory of part files, named after the table, inside an output directory. Writing
it again overwrites that export and leaves the rest of the output directory untouched.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from profitloom.functions import ColumnOrName
from profitloom.operators.sizing import input_bytes
from profitloom.storage.files import join_path
from profitloom.storage.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# RFC 4180. Spark's defaults would escape quotes with a backslash and trim values on write.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a Unicode noncharacter as nullValue, an empty field reads as null and "" as an empty string.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\uffff"}

_ISO_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}
_WRITE_OPTIONS = {
    "csv": {**CSV_DIALECT, **_ISO_TIMESTAMPS, "lineSep": "\n"},
    "json": {**_ISO_TIMESTAMPS, "ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": {**CSV_DIALECT, "lineSep": "\n", "multiLine": "true"},
    "json": {"lineSep": "\n"},
    "parquet": {},
}
FILE_FORMATS = tuple(_WRITE_OPTIONS)

# Gzip files aren't splittable, so cap the number of records per file.
_COMPRESSION_OPTIONS = {
    "none": {},
    "gzip": {
        "compression": "gzip",
        "zlib.compress.level": "THREE",
        "maxRecordsPerFile": "500000",
    },
}
COMPRESSIONS = tuple(_COMPRESSION_OPTIONS)

# As JSON, the master table is over 30 times the size of the ledger's Parquet files.
_COMPRESSION_THRESHOLD_BYTES = 16 * 2**20


def choose_compression(source_df: DataFrame, requested: str | None = None) -> str:
    """Return the requested codec for a row-level text export; default to gzip for large inputs."""
    if requested is None:
        return (
            "gzip" if input_bytes(source_df) > _COMPRESSION_THRESHOLD_BYTES else "none"
        )
    if requested not in COMPRESSIONS:
        raise ValueError(
            f"The compression must be {' or '.join(COMPRESSIONS)}, not {requested!r}"
        )
    return requested


def write_export(
    df: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = "csv",
    compression: str = "none",
) -> str:
    """Write the table ``name`` to the output directory and return the export's path."""
    path = join_path(output_dir, f"{name}.{file_format}")
    options = _WRITE_OPTIONS[file_format] | _COMPRESSION_OPTIONS[compression]
    df.write.save(path, format=file_format, mode="overwrite", **options)
    log.info("Wrote %s", path)
    return path


def read_export(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read an export written by `write_export`."""
    file_format = path.rpartition(".")[2]
    return spark.read.load(
        path, file_format, schema, **_READ_OPTIONS[file_format], **options
    )


def publish(
    df: DataFrame,
    name: str,
    output_dir: str | None,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Write a report as CSV and return it as a DataFrame, computing it only once.

    The result comes from a typed copy, since the CSV can't hold every string and isn't splittable.
    Without ``output_dir``, the report goes to a new path under the cluster's shared directory.
    """
    report_df = df if df.isLocal() else materialize(df, name)
    report_df = report_df.orderBy(*order_by) if order_by else report_df
    write_export(report_df, output_dir or new_folder(df.sparkSession, "report"), name)
    return report_df
