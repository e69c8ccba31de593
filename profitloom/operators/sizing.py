"""DataFrame size estimates for choosing join and partitioning strategies."""

import math

from pyspark.sql import DataFrame

from profitloom.storage.workspace import materialize

# Maximum compressed input for one task's hash table; it is roughly ten times larger in memory.
_HASH_TABLE_BYTES = 16 * 2**20


def _sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without running a job.

    This is an upper bound for filters, projections and aggregations of those files. The optimizer's
    estimate is not: it shrinks with every dropped column, regardless of that column's actual size.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions for the DataFrame's session."""
    return _sql_conf(df).defaultNumShufflePartitions()


def estimate_partition_count(
    df: DataFrame, target_bytes: int, min_partitions: int
) -> int:
    """Estimate the partition count needed for ``target_bytes`` of input per partition.

    Sources of unknown size, such as RDDs, fall back to ``min_partitions``.
    """
    size = input_bytes(df)
    is_size_known = size < _sql_conf(df).defaultSizeInBytes()
    return max(min_partitions, math.ceil(size / target_bytes) if is_size_known else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's whole input is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= _sql_conf(df).autoBroadcastJoinThreshold()


def fits_hash_tables(df: DataFrame) -> bool:
    """Return whether one shuffle partition of the DataFrame fits in a task's memory."""
    return input_bytes(df) <= _HASH_TABLE_BYTES * shuffle_partitions(df)


def materialize_for_size_stats(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for accurate size statistics, unless it can already be broadcast.

    Use this for results that are usually far smaller than their input. Adaptive query execution
    only learns the size after shuffling the other side of a join. Materializing the small side
    first can avoid that shuffle.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition across all cores if the input is too small for its scan to use them all.

    Intended for rows that are expensive to process. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if input_bytes(df) >= parallelism * _sql_conf(df).filesOpenCostInBytes():
        return df
    return df.repartition(parallelism, unique_key)
