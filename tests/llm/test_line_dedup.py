"""Tests that the edit-distance join finds every line pair that brute force finds."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, least, length, levenshtein, lit

from profitloom.llm import line_dedup, queries
from profitloom.llm.edit_distance import (
    bounded_edit_distance,
    character_counts,
    may_be_within_distance,
    segment_keys,
)
from profitloom.llm.line_dedup import (
    find_duplicate_lines,
    remove_duplicate_lines,
    find_similar_lines,
)
from tests.llm.support import (
    make_documents,
    random_text,
    row_multiset,
    checked_document_rows,
)
from tests.support.plans import get_physical_plan


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str
) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def distance(left: str, right: str, limit: int) -> int:
    """Return the edit distance, capped at ``limit + 1``, trying each edit at the first mismatch."""
    if left == right or abs(len(left) - len(right)) > limit or not limit:
        return 0 if left == right else limit + 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    skips = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        distance(left[prefix_len + a :], right[prefix_len + b :], limit - 1)
        for a, b in skips
    )


def brute_force_line_dedup(rows) -> Counter:
    seen, deduplicated = set(), Counter()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            near_matches = (
                min(len(line), len(prev)) >= 10 and distance(line, prev, 2) <= 2
                for prev in seen
            )
            if not line.strip() or not (line in seen or any(near_matches)):
                retained_lines.append(line)
            seen.add(line)
        deduplicated[doc_id, "\n".join(retained_lines)] += 1
    return deduplicated


@pytest.mark.parametrize("limit", [0, 1, 2, 4])
def test_bounded_distance_and_filters_match_levenshtein(spark, limit):
    rng, pairs = random.Random(limit), []
    for _ in range(3000):
        alphabet = rng.choice(["ab", "abcdefgh ", "aé中😀"])
        text = "".join(
            rng.choices(alphabet, k=rng.choice([rng.randint(0, 9), rng.randint(0, 90)]))
        )
        pairs.append(
            sorted(
                [
                    text,
                    apply_random_edits(rng, text, rng.randint(0, limit + 2), alphabet),
                ],
                key=len,
            )
        )
    pairs_df = spark.createDataFrame(
        pa.table(dict(zip(["short", "long"], map(list, zip(*pairs)))))
    )
    short, long = col("short"), col("long")
    index_keys = F.slice(segment_keys(short, length(short), limit), 1, limit + 1)
    length_diff = length(long) - length(short)
    for row in pairs_df.select(
        "*",
        least(levenshtein(short, long), lit(limit + 1)).alias("expected"),
        bounded_edit_distance(short, long, limit).alias("forward"),
        bounded_edit_distance(long, short, limit).alias("backward"),
        arrays_overlap(index_keys, segment_keys(long, length(long), limit)).alias(
            "collide"
        ),
        may_be_within_distance(
            *map(character_counts, (long, short)), length_diff, limit
        ).alias("may"),
    ).collect():
        assert row.forward == row.backward == row.expected, row
        assert row.expected > limit or (
            row.may and (row.collide or len(row.short) <= limit)
        ), row


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert row_multiset(
        queries.lines_removed(spark, small_dir), "doc_id", "text"
    ) == brute_force_line_dedup(rows)


def test_finds_all_pairs_on_skewed_keys_without_python_udfs(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(line_dedup, "_CELL_SIZE", 8)
    monkeypatch.setattr(line_dedup, "_CROWDED_ABOVE", 4)
    monkeypatch.setattr(line_dedup, "_FIRST_WAVE", 1)
    plans = []
    original_write = type(spark.range(0).write).parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", capture_plan_and_write)
    rng = random.Random(5)
    base_line = random_text("hot", 8)
    lines = list(
        dict.fromkeys(
            apply_random_edits(rng, base_line, rng.randint(1, 3), "xyz")
            for _ in range(120)
        )
    )
    expected = Counter(
        (later_id, 0, earlier_id, 0, edits)
        for later_id, line in enumerate(lines)
        for earlier_id in range(later_id)
        if (edits := distance(line, lines[earlier_id], 2)) <= 2
    )
    rows = list(enumerate(lines * 2))
    assert row_multiset(find_similar_lines(make_documents(spark, rows))) == expected
    assert row_multiset(
        find_duplicate_lines(make_documents(spark, rows)), "doc_id", "text"
    ) == brute_force_line_dedup(rows)
    assert plans and not any(
        operator in plan for plan in plans for operator in ("EvalPython", "InArrow")
    )


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark):
    # All 200 million pairs of these lines are one edit apart.
    docs = make_documents(
        spark,
        [(n, f"{random_text('hot', 6)} {chr(0x4E00 + n)}") for n in range(20_000)],
    )
    assert row_multiset(remove_duplicate_lines(docs), "doc_id") == Counter([(0,)])


def test_edge_case_rows(spark):
    long_text = random_text("long", 40_000)
    rows = [
        *[
            (1, "the first line\n\nyes\n \nthe first lines"),
            (2, None),
            (3, ""),
            (4, long_text),
        ],
        *[
            (5, "yet\nyes\n\nthe farst lane"),
            (5, "yet\nyes\n\nthe farst lane"),
            (6, f"x{long_text}y"),
        ],
        (None, "the first line\nits own line"),
    ]
    docs = make_documents(spark, rows)
    removed = {
        row.doc_id: list(map(tuple, row.removed))
        for row in find_duplicate_lines(docs).collect()
    }
    assert removed == {
        **{1: [(4, 1, 0, 1)], 2: [], 3: [], 4: [], 5: [(1, 1, 2, 0), (3, 1, 0, 2)]},
        **{6: [(0, 4, 0, 2)], None: [(0, 1, 0, 0)]},
    }
    expected = [
        (1, "the first line\n\nyes\n "),
        *rows[1:4],
        *[(5, "yet\n")] * 2,
        (None, "its own line"),
    ]
    assert checked_document_rows(remove_duplicate_lines(docs), docs) == Counter(
        expected
    )
    assert find_duplicate_lines(docs.limit(0)).isEmpty()
