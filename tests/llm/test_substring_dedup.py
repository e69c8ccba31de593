"""Tests that duplicate passages are removed from all but the first document containing them."""

from collections import Counter

import numpy as np
import pytest

from profitloom.llm import queries, substring_dedup
from profitloom.llm.minhash import MinHashMatcher, tune_bands
from profitloom.llm.substring_dedup import (
    remove_word_ranges,
    remove_duplicate_passages,
    find_duplicate_passages,
)
from tests.llm.support import (
    brute_force_components,
    make_documents,
    random_text,
    checked_document_rows,
    replace_word,
)


def brute_force_substring_dedup(rows) -> dict[int, list[str]]:
    """Return each document's retained words by comparing all windows and all paragraph pairs."""
    first_doc_ids = {}
    paragraphs = []
    removed = {doc_id: set() for doc_id, _ in rows}
    for doc_id, text in sorted(rows):
        words, start = text.encode().lower().split(), 0
        for i in range(len(words) - 49):
            if first_doc_ids.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                removed[doc_id].update(range(i, i + 50))
        for line in map(bytes.split, text.encode().lower().split(b"\n")):
            if len(line) >= 50:
                shingles = frozenset(zip(*(line[offset:] for offset in range(5))))
                paragraphs.append((doc_id, range(start, start + len(line)), shingles))
                first_doc_ids.setdefault(shingles, doc_id)
            start += len(line)
    components = brute_force_components(
        (shingle_set for *_, shingle_set in paragraphs),
        lambda a, b: 5 * len(a & b) >= 4 * len(a | b),
    )
    for doc_id, span, shingles in paragraphs:
        if min(first_doc_ids[member] for member in components[shingles]) < doc_id:
            removed[doc_id].update(span)
    return {
        doc_id: [
            word
            for i, word in enumerate(text.encode().split())
            if i not in removed[doc_id]
        ]
        for doc_id, text in rows
    }


def assert_equals_brute_force(result_df, rows) -> None:
    actual_rows = result_df.collect()
    original_texts = dict(rows)
    assert {
        row.doc_id: row.text.encode().split() for row in actual_rows
    } == brute_force_substring_dedup(rows)
    assert any(row.removed_words for row in actual_rows)
    for row in actual_rows:
        removed_text = " ".join(
            original_texts[row.doc_id][start:stop] for start, stop in row.removed_spans
        )
        assert len(removed_text.encode().split()) == row.removed_words
        assert row.removed_words or row.text == original_texts[row.doc_id]


def test_tunes_bands_to_target_recall():
    assert tune_bands(0.8, 0.999, 64) == (14, 4)
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.999, 8)


def test_paragraphs_at_jaccard_threshold_collide_and_pass_verification():
    matcher, collisions = MinHashMatcher(), 0
    for seed in range(1000):
        # 80 shared shingles out of 100.
        base_text = random_text(seed, 94)
        pair = [
            base_text.encode(),
            replace_word(replace_word(base_text, 20, "x"), 60, "y").encode(),
        ]
        collisions += (
            np.equal(*(matcher.sketch(text).paragraphs[0].bands for text in pair))
        ).any()
    assert collisions >= 995
    is_similar = matcher.similar(
        [*pair, pair[1] + b" z"], np.array([0]), np.array([1, 2])
    )
    assert is_similar.tolist() == [[True, False]]


@pytest.mark.parametrize(
    "ranges, remaining",
    [
        ([[0, 1]], "b\nc d\n\ne"),
        ([[1, 2]], "a\nc d\n\ne"),
        ([[2, 3], [2, 4]], "a b\n\ne"),
        ([[4, 5], [2, 3]], "a b\nd"),
        ([[0, 5]], ""),
    ],
)
def test_remove_word_ranges_preserves_paragraph_breaks(ranges, remaining):
    assert remove_word_ranges("a b\nc d\n\ne", np.array(ranges))[0] == remaining


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_equals_brute_force(
        queries.passages_removed(spark, small_dir), list(map(tuple, rows))
    )


def test_finds_all_duplicates_in_skewed_buckets(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(substring_dedup, "_BLOCK_SIZE", 4)
    rng = np.random.default_rng(3)
    texts = [random_text("hot", 120)] * 5
    for i in range(90):
        text = texts[rng.integers(len(texts))]
        for position in rng.integers(120, size=rng.integers(1, 5)):
            text = replace_word(text, position, f"w{i}")
        texts.append(text)
    rows = list(zip(rng.permutation(len(texts)).tolist(), texts))
    assert_equals_brute_force(
        find_duplicate_passages(make_documents(spark, rows)), rows
    )


def test_edge_case_rows(spark):
    quote = random_text("quote", 50)
    short_text = random_text("short", 49)
    long_text = random_text("long", 150_000)
    reformatted_quote = quote.replace(" ", "\n", 3).upper().replace("É", "é")
    unchanged_rows = [
        *[
            (1, f"first {quote} again {quote}"),
            (1, f"{quote} same id"),
            (2, None),
            (3, ""),
        ],
        *[
            (4, f"{random_text(4, 30)} {short_text} b"),
            (5, f"{random_text(5, 30)} {short_text} d"),
        ],
    ]
    rows_to_trim = [
        (6, f"{long_text} {reformatted_quote} end"),
        *[(7, f"x {quote} {random_text(7, 30)}")] * 2,
    ]
    rows_to_trim.append((None, f"{quote} {random_text(9, 30)}"))
    docs = make_documents(
        spark,
        [
            *unchanged_rows,
            *rows_to_trim,
            (8, quote),
            (10, rows_to_trim[1][1]),
            (10, rows_to_trim[1][1]),
        ],
    )
    expected = [
        *unchanged_rows,
        (6, f"{long_text} end"),
        *[(7, f"x {random_text(7, 30)}")] * 2,
        (None, random_text(9, 30)),
    ]
    assert checked_document_rows(remove_duplicate_passages(docs), docs) == Counter(
        expected
    )
