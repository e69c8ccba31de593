"""Tests that packing plans are complete and efficient, and that segments never overlap."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from profitloom.llm import queries
from profitloom.llm.packing import (
    assemble_sequences,
    tokenize_into_segments,
    pack_segments,
)
from profitloom.llm.packing_plan import (
    find_best_configurations,
    best_fit_decreasing,
    plan_sequences,
)
from profitloom.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


def count_packed_sequences(histogram: dict[int, int], capacity: int) -> int:
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for configuration, num_sequences in plan.items():
        assert sum(length * count for length, count in configuration) <= capacity
        for length, count in configuration:
            packed_counts[length] += count * num_sequences
    assert packed_counts == histogram
    return plan.total()


def count_unpadded_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def iter_reference_chunks(rows, capacity: int):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(BYTE_BPE_FILE, text), 0], "<u4")
        stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def test_pricing_solves_knapsack_problem():
    actual = find_best_configurations(
        np.array([3, 4, 7]), np.array([4, 6, 9]), np.ones(3), 11, seed=0
    )
    assert actual == [((4, 2), (3, 1)), ((4, 2), (3, 1)), ((7, 1), (4, 1))]


def test_planner_beats_best_fit_on_best_fit_worst_case():
    histogram = {1034: 6 * 10**9, 532: 6 * 10**9, 522: 6 * 10**9, 492: 12 * 10**9}
    assert best_fit_decreasing(Counter(), histogram, 2048).total() == 11 * 10**9
    assert count_packed_sequences(histogram, 2048) <= 9.001 * 10**9


def test_planner_beats_best_fit_without_short_segments():
    histogram = Counter(np.random.default_rng(1).integers(65, 125, 30_000).tolist())
    assert (
        count_packed_sequences(histogram, 256)
        < 0.96 * best_fit_decreasing(Counter(), histogram, 256).total()
    )


@pytest.mark.parametrize(
    "histogram, capacity, fewest",
    [
        ({}, 9, 0),
        ({1: 1}, 1, 1),
        ({9: 4}, 9, 4),
        ({5: 7}, 9, 7),
        ({1: 5000, 2047: 3}, 2048, 6),
    ],
)
def test_packs_simple_histograms_optimally(histogram, capacity, fewest):
    assert count_packed_sequences(histogram, capacity) == fewest


def test_query_matches_reference_chunks_and_packs_near_optimally(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_documents(spark, small_dir).collect()
    expected = Counter(
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in iter_reference_chunks(rows, 2048)
    )
    assert Counter(row[:5] for row in packed_rows) == expected
    total_tokens = sum(row.length for row in packed_rows)
    assert (
        count_unpadded_sequences(packed_rows, 2048)
        <= math.ceil(total_tokens / 2048) + 1
    )


def test_edge_case_rows_and_skewed_lengths(spark, as_if_large):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text("long", 20_000)),
        *[(9, "same")] * 40,
        (10, " a" * 31),
    ]
    docs = make_documents(spark, rows)
    packed_df = pack_segments(
        tokenize_into_segments(
            docs, resolve_tokenizer_path(BYTE_BPE_FILE), 0, 32
        ).withColumn("offset", lit("x")),
        32,
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        iter_reference_chunks(rows, 32)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_unpadded_sequences(packed_rows, 32)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert pack_segments(
        tokenize_into_segments(docs.limit(0), resolve_tokenizer_path(BYTE_BPE_FILE), 0)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_segment_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack_segments(
            spark.range(1).select(lit(length).cast("long").alias("length")), 32
        )
