"""Utilities for joining large fact tables to dimensions and global aggregates."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    grouping,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
)

from profitloom.operators.columns import small_frame
from profitloom.operators.sizing import (
    fits_broadcast,
    fits_hash_tables,
    shuffle_partitions,
)

# Fraction of rows sampled to detect hot keys. Affects partition balance, never the result.
_SAMPLE_FRACTION = 0.02
# Salt buckets are this many times smaller than a partition so that they distribute evenly.
_SALT_BUCKETS_PER_PARTITION = 64


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(fraction=_SAMPLE_FRACTION, seed=0)


def _hot_keys_in_sample(sample_df: DataFrame, key: str) -> dict[object, int]:
    num_partitions = shuffle_partitions(sample_df)
    keys = sample_df.select(col(key).alias("key"))
    counts = keys.rollup("key").agg(
        F.count("*").alias("n"), grouping("key").alias("overall")
    )
    top_counts = counts.orderBy(desc("n"), desc("overall")).take(4 * num_partitions + 1)
    load_by_key = {
        row.key: num_partitions * row.n / top_counts[0].n
        for row in top_counts[1:]
        if row.n > 1
    }
    return {
        hot_key: math.ceil(load * _SALT_BUCKETS_PER_PARTITION)
        for hot_key, load in load_by_key.items()
        if load > 0.25
    }


def estimate_salt_buckets(df: DataFrame, key: str) -> dict[object, int]:
    """Estimate the number of salt buckets for each hot key, including null.

    A key is hot if it would fill over a quarter of a shuffle partition. There are fewer than four
    such keys per partition, which bounds the data collected to the driver.
    """
    return _hot_keys_in_sample(_sample_rows(df.select(key)), key)


def _salt_bucket_count(key: str, buckets_by_key: dict[object, int]) -> Column:
    num_buckets = when(col(key).isNull(), buckets_by_key.get(None, 1))
    if non_null_buckets := {
        hot_key: count
        for hot_key, count in buckets_by_key.items()
        if hot_key is not None
    }:
        bucket_map = map_from_arrays(
            lit(list(non_null_buckets)), lit(list(non_null_buckets.values()))
        )
        num_buckets = num_buckets.when(
            col(key).isin(*non_null_buckets), bucket_map[col(key)]
        )
    return num_buckets.otherwise(1)


def _with_salt(
    df: DataFrame, num_buckets: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add a deterministic, content-based salt so that retried tasks partition rows identically."""
    return df.withColumn("_salt", pmod(F.hash(*spread_by), num_buckets))


def _replicate_per_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    return df.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))


def salt_hot_keys(
    df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    add_key: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``add_key(df)`` with a ``salt`` column that splits hot keys and is null otherwise.

    ``add_key`` computes the key column. Hot key detection applies it only to a small sample.
    """
    num_buckets = _salt_bucket_count(
        key, _hot_keys_in_sample(add_key(_sample_rows(df)), key)
    )
    return add_key(df).withColumn(
        "salt", when(num_buckets > 1, pmod(F.hash(*spread_by), num_buckets))
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, using a broadcast or salting to avoid join key skew.

    A dimension within the session's broadcast threshold is broadcast. Otherwise a shuffle join is
    used: fact rows with hot keys are salted by a hash of ``spread_by``, and only the dimension rows
    for those keys are replicated across salt buckets.

    Hot keys are detected in ``probe``, which defaults to ``facts``. Pass the upstream table when
    the facts are expensive to compute or streaming. ``how`` must be left, inner, semi or anti.
    The fact columns come first, in their original order.
    """
    fact_cols, join_keys = facts.columns, [key]
    if fits_broadcast(dimension):
        strategy = "broadcast"
    else:
        # A shuffled hash join avoids sorting the facts, but unlike sort-merge it can't spill.
        strategy = "shuffle_hash" if fits_hash_tables(dimension) else "merge"
        if buckets_by_key := estimate_salt_buckets(
            facts if probe is None else probe, key
        ):
            num_buckets = _salt_bucket_count(key, buckets_by_key)
            facts = _with_salt(facts, num_buckets, spread_by)
            dimension = _replicate_per_salt(dimension, num_buckets)
            join_keys.append("_salt")
    joined = facts.join(dimension.hint(strategy), join_keys, how).drop("_salt")
    return joined.select(*dict.fromkeys(fact_cols + joined.columns))


def join_one_to_many(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    *,
    child_id: str,
    child_keys: DataFrame,
) -> DataFrame:
    """Left join parents to children, handling join key skew on the right side.

    ``child_id`` must be a non-null column. ``child_keys`` is the cheapest available source of the
    children's join key column.
    """
    buckets_by_key = (
        {}
        if fits_broadcast(children)
        else estimate_salt_buckets(child_keys.dropna(), key)
    )
    if not buckets_by_key:
        return parents.join(children, key, "left")
    num_buckets = _salt_bucket_count(key, buckets_by_key)
    salted = _with_salt(children, num_buckets, [child_id])
    joined = (
        _replicate_per_salt(parents, num_buckets)
        .join(salted, [key, "_salt"], "left")
        .drop("_salt")
    )
    # A parent with a hot key always has children, so its unmatched replicas can be dropped.
    return joined.filter(col(child_id).isNotNull() | (num_buckets == 1))


def suffix_conflicting_columns(
    dimension: DataFrame, existing_cols: Sequence[str], key: str, suffix: str
) -> DataFrame:
    """Append ``suffix`` to dimension columns also in ``existing_cols``, except the join key."""
    conflicts = (set(dimension.columns) & set(existing_cols)) - {key}
    return dimension.withColumnsRenamed({name: name + suffix for name in conflicts})


def materialize_single_row(summary: DataFrame) -> DataFrame:
    """Eagerly compute a single-row summary so `with_scalars` can attach it without extra jobs."""
    return small_frame(summary.sparkSession, summary.take(2), summary.schema)


def with_scalars(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Add the columns of single-row summaries to every row, as literals or scalar subqueries.

    An empty summary yields nulls, and one with multiple rows is an error.
    """
    for summary in summaries:
        if summary.isLocal() and len(rows := summary.collect()) == 1:
            cells = zip(rows[0], summary.schema)
            summary_struct = struct(
                *(
                    lit(value).cast(field.dataType).alias(field.name)
                    for value, field in cells
                )
            )
        else:
            summary_struct = summary.select(struct("*")).scalar()
        df = df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")
    return df


def full_outer_join(key: str, **sides: DataFrame) -> DataFrame:
    """Full outer join two named DataFrames, setting ``found_in`` to ``both`` or ``<name>_only``."""
    (left_name, left), (right_name, right) = sides.items()
    joined = left.withColumn("_left", lit(True)).join(
        right.withColumn("_right", lit(True)), key, "full"
    )
    found_in = (
        when(col("_right").isNull(), f"{left_name}_only")
        .when(col("_left").isNull(), f"{right_name}_only")
        .otherwise("both")
    )
    return joined.withColumn("found_in", found_in).drop("_left", "_right")
