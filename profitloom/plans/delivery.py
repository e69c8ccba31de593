"""Concurrent output writes with a manifest of row counts and control totals."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from profitloom.functions import ColumnOrName
from profitloom.functions.numbers import total
from profitloom.operators.columns import small_frame
from profitloom.operators.concurrency import run_concurrently
from profitloom.storage.sinks import write_export

log = logging.getLogger(__name__)

_MANIFEST = (
    "output_name string, file_format string, row_count bigint, control_total double"
)


@dataclass(frozen=True)
class Output:
    """A table to publish. Its ``control`` column is summed for downstream reconciliation."""

    name: str
    rows: DataFrame
    control: str
    order: Sequence[ColumnOrName] = ()
    file_format: str = "csv"
    compression: str = "none"

    def write(self, output_dir: str) -> tuple[str, str, int, float]:
        """Write the table and return its manifest entry, using metrics observed during the write."""
        observation = Observation()
        df = self.rows.orderBy(*self.order) if self.order else self.rows
        control_total = total(self.control).cast("double")
        df = df.observe(
            observation, count("*").alias("rows"), control_total.alias("total")
        )
        write_export(df, output_dir, self.name, self.file_format, self.compression)
        return (
            self.name,
            self.file_format,
            observation.get["rows"],
            observation.get["total"],
        )


def _report_findings(findings: DataFrame, name: str, output_dir: str) -> None:
    rows = findings.collect()
    report_df = small_frame(findings.sparkSession, rows, findings.schema)
    write_export(report_df.coalesce(1), output_dir, name)
    for finding in rows:
        log.info("%s: %s", name, finding.asDict())


def deliver(
    spark: SparkSession,
    outputs: Sequence[Output],
    output_dir: str,
    run: str,
    **checks: DataFrame,
) -> DataFrame:
    """Overwrite all outputs and return a manifest of their row counts and control totals.

    ``checks`` are small data quality reports that are logged and written alongside the outputs.
    ``<run>_manifest.csv`` is truncated first and populated last, so consumers can distinguish a
    complete run from the partial output of an interrupted one.
    """
    manifest_name = f"{run}_manifest"
    write_export(small_frame(spark, [], _MANIFEST), output_dir, manifest_name)
    writes = [partial(output.write, output_dir) for output in outputs]
    reports = [
        partial(_report_findings, findings, name, output_dir)
        for name, findings in checks.items()
    ]
    manifest_rows = run_concurrently(spark, writes + reports)[: len(writes)]
    manifest_df = small_frame(spark, manifest_rows, _MANIFEST).coalesce(1)
    write_export(manifest_df, output_dir, manifest_name)
    return manifest_df
