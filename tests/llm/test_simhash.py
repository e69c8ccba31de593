"""Tests for SimHash fingerprints, the Gray-order index and the resulting connected components."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from profitloom.llm import clustering, queries, simhash
from profitloom.llm.gray_index import GrayIndex, gray_rank
from profitloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicates,
)
from tests.llm.support import (
    brute_force_components,
    make_documents,
    random_text,
    row_multiset,
    checked_document_rows,
    replace_word,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(rows) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components(
        (code for _, code in fingerprints), lambda a, b: (a ^ b).bit_count() <= 3
    )

    def get_cluster_id(code: int) -> int | None:
        return min(
            (
                i
                for i, other in fingerprints
                if i is not None and other in components[code]
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{code:016x}", get_cluster_id(code)) for doc_id, code in fingerprints
    )


def generate_random_walk_codes(count: int) -> np.ndarray:
    """Generate distinct codes from random walks that flip up to five bits per step."""
    rng, codes = np.random.default_rng(count), []
    for i in range(count):
        code = codes[-1] if i % 20 else int(rng.integers(2**64, dtype=np.uint64))
        codes.append(
            code
            ^ sum(
                1 << int(bit) for bit in set(rng.integers(64, size=rng.integers(1, 6)))
            )
        )
    return np.unique(np.array(codes, np.uint64))


def test_gray_rank_inverts_gray_encoding():
    ranks = np.arange(2**63 - 50, 2**63 + 50, dtype=np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("count", [1, 2, 5, 17, 1500])
@pytest.mark.parametrize("limit", [0, 3, 7])
def test_index_finds_all_codes_within_hamming_distance(count, limit):
    index = GrayIndex(generate_random_walk_codes(count))
    query_codes = index.codes ^ np.arange(
        len(index.codes), dtype=np.uint64
    ) % np.uint64(2)
    matches = [
        pair for batch in index.search(query_codes, limit) for pair in zip(*batch)
    ]
    distances = np.bitwise_count(query_codes[:, None] ^ index.codes)
    assert sorted(matches) == list(zip(*np.nonzero(distances <= limit)))


def test_components_are_complete_with_dense_ranges_and_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_STRETCH_SIZE", 3)
    monkeypatch.setattr(clustering, "_LINKS_PER_TASK", 300)
    codes = generate_random_walk_codes(400)
    nodes = spark.createDataFrame(pa.table({"node": codes.view(np.int64)}))
    components = brute_force_components(
        codes.view(np.int64).tolist(), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    )
    expected = Counter(
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )
    assert row_multiset(find_hamming_components(nodes, 3)) == expected


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(queries.near_copies(spark, small_dir)) == brute_force_clusters(
        rows
    )


def test_edge_case_rows(spark):
    long_text = random_text("long", 70_000)
    rows = [
        *[(5, None), (4, ""), (6, " \t\n")],
        *[(None, "two Words"), (8, "TWO\vwords"), (8, "TWO\vwords")],
        *[
            (None, "no id"),
            (9, long_text),
            (1, replace_word(long_text, 69_999, "x")),
            (1, "É é"),
        ],
    ]
    docs = make_documents(spark, rows)
    assert row_multiset(find_near_duplicates(docs)) == brute_force_clusters(rows)
    assert checked_document_rows(drop_near_duplicates(docs), docs) == Counter(
        rows[n] for n in (1, 4, 6, 8, 9)
    )
