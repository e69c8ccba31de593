"""Exact ranks, running totals and top-k queries without a single-partition sort of the full table."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from profitloom.functions import ColumnOrName
from profitloom.functions.numbers import or_zero, total
from profitloom.storage.workspace import materialize

# ``monotonically_increasing_id`` stores a row's position within its partition in the low bits.
_POSITION_BITS = 33


class Ranking(NamedTuple):
    """Rows ranked from 1 to ``size``."""

    rows: DataFrame
    size: int


def row_count_for_share(row_count: int, share: float) -> int:
    """Return ``ceil(row_count * share)`` exactly. In floating point, 7% of 100 rows would give 8."""
    return math.ceil(row_count * Fraction(str(share)))


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1 in the leading column ``rank_col``.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(rank_col), "*")


def _partition_offset(partition_totals: list[Row], measure: str) -> Column:
    """Return the sum of ``measure`` over all partitions preceding the row's partition."""
    totals_by_id = {row["_slice"]: row[measure] for row in partition_totals}
    preceding_totals = (
        totals_by_id.get(i, 0) for i in range(max(totals_by_id, default=0))
    )
    return lit(list(accumulate(preceding_totals, initial=0)))[col("_slice")]


def rank_all(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> Ranking:
    """Assign global row numbers, optionally with running totals (output name: source column).

    Rows are range-partitioned, sorted and materialized to keep partition bounds stable on retry.
    Per-partition totals then provide the offsets that convert local positions to global ones.
    End ``order_by`` with a unique key so that ranks are deterministic and ties can span partitions.
    """
    running_totals = running_totals or {}
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "ranking"
    )
    indexed_df = indexed_df.withColumn(
        "_slice", shiftright("_id", _POSITION_BITS).cast("int")
    )
    sums = [total(column).alias(name) for name, column in running_totals.items()]
    partition_totals = (
        indexed_df.groupBy("_slice").agg(count("*").alias(rank_col), *sums).collect()
    )

    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_values = {rank_col: col("_id") % (1 << _POSITION_BITS) + 1} | {
        name: or_zero(F.sum(column).over(running_window))
        for name, column in running_totals.items()
    }
    ranked_df = indexed_df.withColumns(
        {
            name: _partition_offset(partition_totals, name) + value
            for name, value in local_values.items()
        }
    )
    return Ranking(
        ranked_df.drop("_id", "_slice"), sum(row[rank_col] for row in partition_totals)
    )
