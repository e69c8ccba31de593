"""Compare the generic operators with brute-force results on their large-data code paths."""

from collections import Counter
from itertools import accumulate, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from profitloom.operators.columns import row_fingerprint, small_frame
from profitloom.operators.components import connected_components
from profitloom.operators.cooccurrence import Baskets
from profitloom.operators.joins import join_one_to_many, lookup, with_scalars
from profitloom.operators.ranking import rank_all, row_count_for_share
from tests.support.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_facts(spark, num_rows):
    """Build a fact table split equally between one hot key, null keys and uniform keys."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN CAST(id % 500 AS STRING) END AS key"
    )
    return spark.range(num_rows).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts_df = make_skewed_facts(spark, 6_000)
    rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("unused", 4),
        *((str(n), n) for n in range(250)),
    ]
    dimension_df = small_frame(spark, rows, "key string, value int")
    joined_df = lookup(facts_df, dimension_df, "key", spread_by=["id"], how=how)
    assert_rows_equal(
        joined_df,
        facts_df.join(dimension_df, "key", how).select(*joined_df.columns).collect(),
    )


def test_salted_join_balances_hot_and_null_keys_across_partitions(spark):
    dimension_df = small_frame(spark, [("hot", 1)], "key string, value int")
    joined_df = lookup(
        make_skewed_facts(spark, 60_000), dimension_df, "key", spread_by=["id"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.5 * 60_000 / len(partition_sizes)


def test_one_to_many_join_matches_left_join_and_balances_partitions(spark):
    parents_df = small_frame(
        spark, [("hot",), ("7",), ("childless",), (None,)], "key string"
    )
    children_df = make_skewed_facts(spark, 60_000)
    joined_df = join_one_to_many(
        parents_df,
        children_df,
        "key",
        child_id="id",
        child_keys=children_df.select("key"),
    )
    assert_rows_equal(joined_df, parents_df.join(children_df, "key", "left").collect())
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_with_scalars_returns_nulls_for_empty_summary(spark):
    empty_df = spark.range(0).select(col("id").alias("total"))
    assert_rows_equal(with_scalars(spark.range(2), empty_df), [(0, None), (1, None)])


def test_ranks_and_running_totals_continue_across_partitions(spark):
    rng = Random(0)
    rows = [(key, rng.choice([0, 0, rng.randrange(-50, 50)])) for key in range(2_000)]
    df = small_frame(spark, rows, "key int, value bigint")
    ranking = rank_all(df, [desc("value"), "key"], "rank", {"so_far": "value"})

    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = accumulate(value for _, value in sorted_rows)
    assert ranking.size == len(rows)
    assert len(ranking.rows.inputFiles()) > 1
    assert_rows_equal(
        ranking.rows,
        [(*row, rank, next(running_totals)) for rank, row in enumerate(sorted_rows, 1)],
    )


def test_row_count_for_share_is_exact():
    assert [
        row_count_for_share(100, 0.07),
        row_count_for_share(11, 0.2),
        row_count_for_share(0, 0.2),
    ] == [7, 3, 0]


def brute_force_components(edges):
    components = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for src, dst in edges:
        if src != dst:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = Random(0)
    shuffled_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(1_000, 1_300)),
        *((2_999, leaf) for leaf in range(2_000, 2_400)),
        *(
            (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300))
            for _ in range(170)
        ),
        *[(5_000, 5_000), (5_001, 5_002), (5_002, 5_001)],
    ]
    edges_df = small_frame(spark, [*edges, (None, 7)], "one int, other int")
    assert_rows_equal(
        connected_components(edges_df, "one", "other"), brute_force_components(edges)
    )


def shared_counts(spark, basket_items, bulk_lines, min_shared, twins_listed):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    baskets = Baskets.of(
        small_frame(spark, rows, "basket string, item int"), bulk_lines
    )
    items = baskets.frequencies()
    partners = items.selectExpr("item AS partner", "item AS preference")
    assert baskets.count() == len(basket_items)
    return baskets.shared_counts(
        items, partners, min_shared=min_shared, twins_listed=twins_listed
    )


@pytest.mark.parametrize(
    ("bulk_lines", "min_shared"), [(99, 2), (6, 1), (6, 3), (0, 2)]
)
def test_cooccurrence_counts_are_exact_for_any_bulk_threshold(
    spark, bulk_lines, min_shared
):
    rng = Random(0)
    basket_items = [
        rng.choices(range(30), k=rng.choice([1, 2, 4, 5, 25])) for _ in range(40)
    ]
    pair_counts = Counter(
        pair for items in basket_items for pair in permutations(set(items), 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    ]
    assert_rows_equal(
        shared_counts(spark, basket_items, bulk_lines, min_shared, twins_listed=30),
        expected,
    )


def test_bulk_baskets_are_not_exploded_into_pairs(spark):
    basket_size = 30_000
    basket_items = [range(basket_size), range(basket_size), range(basket_size), [7, 9]]
    pairs_df = shared_counts(
        spark, basket_items, bulk_lines=200, min_shared=3, twins_listed=1
    )
    assert_rows_equal(
        pairs_df,
        [(7, 9, 4), (9, 7, 4), *((item, 0, 3) for item in range(1, basket_size))],
    )


def test_fingerprints_match_only_for_equivalent_rows(spark):
    equivalent_pairs = [("a", None, None), ("a", None, float("nan"))], [
        ("a", "b", 0.0),
        ("a", "b", -0.0),
    ]
    distinct_rows = [(None, "a", None), ("a", "", None), ("ab", "", 0.0)]
    df = small_frame(
        spark,
        [*equivalent_pairs[0], *equivalent_pairs[1], *distinct_rows],
        "x string, y string, z double",
    )
    assert df.select(row_fingerprint(df)).distinct().count() == len(
        equivalent_pairs
    ) + len(distinct_rows)
