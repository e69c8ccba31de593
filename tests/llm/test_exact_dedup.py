"""Tests for the cuckoo filter, the content index and exact deduplication."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from profitloom.llm import exact_dedup, queries, reference_sql
from profitloom.llm.cuckoo import ContentIndex, CuckooFilter
from profitloom.llm.exact_dedup import (
    _shard_changes,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    make_documents,
    random_text,
    row_multiset,
    checked_document_rows,
)
from tests.support.comparison import assert_matches_sql

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
LONG_TEXT = random_text("long", 200_000)
EDGE_CASE_ROWS = [
    *[(1, "Été"), (2, "été"), (3, "éTé"), (3, "éTé"), (None, "été")],
    *[(4, None), (5, ""), (None, "alone"), (6, "one"), (6, "two")],
    *[(7, LONG_TEXT), (8, LONG_TEXT.upper().replace("É", "é")), (9, LONG_TEXT + ".")],
]


def digest(number: int) -> bytes:
    return hashlib.sha256(str(number).encode()).digest()


def test_filter_reaches_high_load_factor_with_few_false_positives():
    num_inserted = 0
    cuckoo_filter = CuckooFilter(1024)
    while cuckoo_filter.add(digest(num_inserted)):
        num_inserted += 1
    assert num_inserted > 0.9 * 4 * 1024
    assert sum(digest(-i) in cuckoo_filter for i in range(1, 20_000)) < 15


def test_index_resizes_and_removes_deleted_entries():
    index = ContentIndex(buckets=1)
    entries = [index.insert(digest(i), b"%d" % i) for i in range(3000)]
    assert index.filter.buckets >= 1024
    assert index.insert(digest(0), b"0") is entries[0]
    for entry in entries[::2]:
        index.delete(entry)
    found = [index.find(entry.digest, entry.content) for entry in entries]
    assert found == [
        entry if i % 2 or not i else None for i, entry in enumerate(entries)
    ]
    assert sum(entry.digest in index.filter for entry in entries[2::2]) < 5


def test_index_handles_hash_collisions():
    index = ContentIndex()
    first = index.insert(digest(1), b"one")
    second = index.insert(digest(1), b"other")
    index.delete(first)
    assert (index.find(digest(1), b"one"), index.find(digest(1), b"other")) == (
        None,
        second,
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_copies(spark, sample_dir),
        reference_sql.EXACT_COPIES_SQL,
        sample_dir,
    )


def test_deduplicates_edge_case_rows(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    assert row_multiset(find_exact_duplicates(docs), *RESULT_COLUMNS) == Counter(
        [
            *[(1, 1, 1, True), (2, 3, 4, False), (3, 3, 4, True), (3, 3, 4, False)],
            *[
                (None, 3, 4, False),
                (4, 5, 2, False),
                (5, 5, 2, True),
                (None, None, 1, True),
            ],
            *[
                (6, 6, 1, True),
                (6, 6, 1, True),
                (7, 8, 2, False),
                (8, 8, 2, True),
                (9, 9, 1, True),
            ],
        ]
    )
    expected = Counter(EDGE_CASE_ROWS[i] for i in (0, 2, 6, 7, 8, 9, 11, 12))
    assert checked_document_rows(drop_exact_duplicates(docs), docs) == expected
    assert find_exact_duplicates(docs.limit(0)).isEmpty()


def test_hot_key_is_split_across_shards_and_merged(spark):
    docs = make_documents(spark, [(i, "Hot" if i % 3 else f"{i}") for i in range(3000)])
    shard_counts = _shard_changes(docs, lit(False), lit(0)).groupBy("shard").count()
    assert shard_counts.agg(F.max("count")).first()[0] < 400
    assert row_multiset(find_exact_duplicates(docs), *RESULT_COLUMNS) == Counter(
        (i, 2999, 2000, i == 2999) if i % 3 else (i, i, 1, True) for i in range(3000)
    )


def test_hot_key_content_is_emitted_once_per_partition(spark, as_if_large):
    docs = make_documents(spark, [(i, "Hot") for i in range(3000)])
    changes = _shard_changes(docs, lit(False), lit(0))
    members = changes.mapInArrow(exact_dedup._index_shards, exact_dedup._MEMBER_SCHEMA)
    partition_ids = members.filter("content IS NOT NULL").select(spark_partition_id())
    assert list(row_multiset(partition_ids).values()) == [1] * 8


def test_deletes_apply_to_hot_key_duplicates(spark, as_if_large):
    text_expr = "IF(id % 2 = 0, 'even', 'odd') AS text"
    inserts = spark.range(3000).selectExpr("id AS doc_id", text_expr, "false AS gone")
    deletes = inserts.filter("doc_id >= 2000").withColumn("gone", lit(True))
    result_df = find_exact_duplicates(inserts.union(deletes), deleted="gone")
    assert row_multiset(result_df, *RESULT_COLUMNS) == Counter(
        (i, 1998 + i % 2, 1000, i >= 1998) for i in range(2000)
    )


def test_changelog_delete_promotes_next_duplicate(spark):
    changelog = [
        *[(1, "a", False), (2, "A", False), (3, "a", None), (3, "a", True)],
        *[
            (4, "b", False),
            (4, "b", True),
            (5, "c", True),
            (5, "c", False),
            (9, "a", True),
        ],
    ]
    schema = "seq long, doc_id long, text string, gone boolean"
    changes = spark.createDataFrame(
        [(seq, *row) for seq, row in enumerate(changelog)], schema
    )
    result_df = find_exact_duplicates(changes, deleted="gone", order="seq")
    assert row_multiset(result_df, *RESULT_COLUMNS) == Counter(
        [(1, 2, 2, False), (2, 2, 2, True), (5, 5, 1, True)]
    )
