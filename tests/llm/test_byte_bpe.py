"""Tests that the SQL codec matches tiktoken's token IDs and decodes them to the original bytes."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from profitloom.llm import byte_bpe, queries
from profitloom.llm.byte_bpe import SPLIT_PATTERN, Codec, read_ranks
from profitloom.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text, row_multiset


def load_tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    ranks = read_ranks(resolve_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_codec_matches_tiktoken_on_merge_ties_and_long_words(name):
    rng = random.Random(1)
    texts = [
        "a" * 100_001,
        "the" * 20_000,
        "-" * 999,
        " " * 500,
        "\n" * 77,
        "0" * 65,
        "中文" * 400,
    ]
    for alphabet in ("ab", "aeinst", "=-*.", "0123", "é中😀 \n's\x1c\x85 "):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(100)
        ]
    with Codec(read_ranks(resolve_tokenizer_path(name))) as codec:
        ids = codec.encode(pa.array(texts), SPLIT_PATTERN)
        assert ids.to_pylist() == load_tiktoken_encoding(name).encode_ordinary_batch(
            texts
        )
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_round_trip_query_matches_tiktoken(spark, sample_dir):
    encoding = load_tiktoken_encoding()
    expected = Counter()
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = np.array(encoding.encode_ordinary(row.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        )
        expected[(row.doc_id, len(ids), *digests)] += 1
    assert row_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_round_trips_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text("long", 150_000)),
        (1, ""),
        (9, "same"),
        (9, "same"),
    ]
    docs = make_documents(spark, rows).coalesce(2)
    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    encoding = load_tiktoken_encoding()
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result
    ) == Counter(
        (doc_id, tuple(encoding.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    null_result_df = byte_bpe.round_trip(docs.filter("text IS NULL"), ranks_path)
    assert row_multiset(null_result_df) == Counter([(0, b"", b"")])
    assert byte_bpe.encode(docs.limit(0), ranks_path).isEmpty()


def test_invalid_token_ids_decode_to_null():
    with Codec(read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))) as codec:
        ids = pa.array(
            [None, [], [64, 999_999], [64, None], [64, 65]], pa.list_(pa.int32())
        )
        assert codec.decode(ids).to_pylist() == [None, b"", None, None, b"ab"]
