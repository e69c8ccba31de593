"""Tests that top-k search exactly matches brute-force scoring of every pair."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from profitloom.llm import queries, reference_sql, top_k
from profitloom.llm.top_k import BlockMaxIndex, quantize, top_k_search
from tests.llm.support import row_multiset
from tests.support.comparison import assert_matches_sql


def inner_product(left, right):
    return max(1 - 2**63, min(2**63 - 1, sum(a * b for a, b in zip(left, right))))


def brute_force_top_k(rows, query_rows, k):
    results = Counter()
    for query_id, query in query_rows:
        scored = sorted(
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        top_hits = enumerate(scored[:k], start=1)
        results.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_hits
        )
    return results


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, reference_sql.NEAREST_EMBEDDINGS_SQL, sample_dir)


def test_ties_duplicates_and_edge_case_vectors_across_shards_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "_SHARD_WEIGHTS", 200)
    monkeypatch.setattr(top_k, "_BATCH_WEIGHTS", 20)
    weights = np.random.default_rng(1).integers(-2, 3, (200, 4)).tolist()
    rows = [
        *enumerate(weights),
        (7, weights[7]),
        (-5, []),
        (300, [9]),
        (301, [0, 0, 0, 0, 9]),
    ]
    invalid_rows = [(None, [9, 9]), (400, None), (401, [9, None])]
    query_rows = [*rows[::20], (500, [0, 0]), (501, [1, 1, 1, 1, 1, 1])]
    vectors_df = spark.createDataFrame(
        rows + invalid_rows, "vec_id long, vector array<long>"
    )
    queries_df = spark.createDataFrame(
        query_rows * 2 + invalid_rows, "query_id long, vector array<long>"
    )
    result_df = top_k_search(
        vectors_df.withColumn("shard", lit("x")),
        queries_df,
        7,
        skip_own=True,
        block_rows=4,
    )
    assert row_multiset(result_df) == brute_force_top_k(rows, query_rows, 7)


@pytest.mark.parametrize("asking", [slice(0, 2), slice(None)])
def test_large_weights_are_scored_without_overflow(spark, asking):
    large_vectors = [
        [2**40, 1],
        [2**40, -(2**40)],
        [2**40 + 1, 2**40],
        [-(2**50), 3],
        [2**50, 2**50],
    ]
    rows = list(
        enumerate([[1, 2], [-3, 1], *large_vectors, *([n, 1] for n in range(30))])
    )
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries_df = spark.createDataFrame(
        rows[asking], "query_id long, vector array<long>"
    )
    result_df = top_k_search(vectors_df, queries_df, 4, skip_own=True, block_rows=2)
    assert row_multiset(result_df) == brute_force_top_k(rows, rows[asking], 4)


def test_small_and_empty_inputs(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2]), (2, [-3])], "vec_id long, vector array<long>"
    )
    queries_df = vectors_df.toDF("query_id", "vector").filter("query_id = 1")
    assert row_multiset(top_k_search(vectors_df, queries_df)) == Counter(
        [(1, 1, 1, 4), (1, 2, 2, -6)]
    )
    assert top_k_search(vectors_df.limit(0), queries_df).isEmpty()
    assert top_k_search(vectors_df, queries_df.limit(0)).isEmpty()


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.0001, float("nan"), float("-inf"), None, 1e30]
    df = spark.createDataFrame([(values,)], "x array<float>")
    assert df.select(quantize(col("x"), 1024)).first()[0] == [512, -1, *[None] * 4]


@pytest.mark.parametrize("block_rows", [1, 16])
def test_blocks_of_similar_rows_are_pruned(block_rows):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-99, 99, (50, 12))
    vectors = np.repeat(centroids, 64, axis=0) + rng.integers(0, 5, (3200, 12))
    ids = np.arange(len(vectors))
    hits = BlockMaxIndex(ids, vectors, block_rows).search(
        ids[::400], vectors[::400], 10, True
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [row[2:] for row in brute_force_top_k(rows, rows[::400], 10)]
    assert list(zip(hits.row_ids.tolist(), hits.scores.tolist())) == expected
    assert hits.blocks_scored < 0.1 * 8 * len(vectors) / block_rows
