"""Exact distinct counts over a stream, with map-side deduplication before the shuffle.

``dropDuplicates`` on a stream shuffles every duplicate of a row to one task. A streaming
aggregation partially aggregates within each task first, so it is used instead. Its state tracks the
first and latest batch in which a key occurred, and the key is new exactly when the two are equal.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    grouping_id,
    struct,
    when,
)


def _with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    """Add the batch start time. In a stream, ``current_timestamp`` is stable across replays."""
    return stream_df.withColumn("_batch", current_timestamp())


def _is_new() -> Column:
    return F.min("_batch") == F.max("_batch")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """In update mode, emit each distinct row once, in the batch where it first occurs."""
    flagged_df = (
        _with_batch_timestamp(stream_df)
        .groupBy(*stream_df.columns)
        .agg(_is_new().alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")


@dataclass(frozen=True)
class RunningTotals:
    """Exact ``distinct`` counts (output name -> input column) and regular aggregates per key.

    `updates` converts a stream to changes, and `combine` merges any number of changes into one row
    per key. Distinct counts are emitted as increments. The aggregates are emitted as a cumulative
    ``totals`` struct whose first field is a row count, so the latest struct is also the maximum.
    """

    keys: Sequence[str]
    distinct: Mapping[str, str]

    def updates(self, stream_df: DataFrame, **aggregates: Column) -> DataFrame:
        """Return changes from a single stateful aggregation over keys and their distinct values."""
        distinct_cols = list(self.distinct.values())
        grouping_sets = [
            list(self.keys),
            *([*self.keys, column] for column in distinct_cols),
        ]
        grouped = _with_batch_timestamp(stream_df).groupingSets(
            grouping_sets, *self.keys, *distinct_cols
        )
        totals = struct(
            count("*").alias("rows"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        is_key_level = grouping_id() == 2 ** len(distinct_cols) - 1
        aggregated_df = grouped.agg(
            when(is_key_level, totals).alias("totals"), _is_new().alias("_is_new")
        )
        increments = (
            (col("_is_new") & col(column).isNotNull()).cast("bigint").alias(name)
            for name, column in self.distinct.items()
        )
        return aggregated_df.select(*self.keys, *increments, "totals")

    def combine(self, changes: DataFrame) -> DataFrame:
        """Sum the increments and keep the latest totals for each key."""
        counts = (F.sum(name).alias(name) for name in self.distinct)
        return changes.groupBy(*self.keys).agg(*counts, F.max("totals").alias("totals"))
