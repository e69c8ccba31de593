"""Tests for token ID round trips and corruption detection in the seekable file format."""

import io
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, normalizers

from profitloom.llm import queries
from profitloom.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from profitloom.llm.token_files import read_token_files, write_token_files
from profitloom.llm.tokenization import WordEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
    row_multiset,
)

WORD_BPE_FILE = "word_bpe_49k.json"
TOKENIZED_DOCS = [
    (5, [1, 2, 3] * 99),
    (None, []),
    (-1, [70_000, 2]),
    (8, list(range(500))),
]


def build_token_file() -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream)
    for doc_id, ids in TOKENIZED_DOCS:
        writer.add(doc_id, np.array(ids, np.uint32))
    writer.finish()
    return stream.getvalue()


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(2)
    alphabet = "aZs t  .,'1\n\t  ́é中😀\x1f\x85 Σ"
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(alphabet, k=30)) for _ in range(3000)),
    ]
    encoder = WordEncoder(Tokenizer.from_file(resolve_tokenizer_path(name)).to_str())
    assert encoder._by_words
    assert encode_texts(encoder, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = WordEncoder(tokenizer.to_str())
    assert encode_texts(encoder, ["a b c", ""]) == [tokenizer.encode("a b c").ids, []]


def test_standard_zstd_reader_returns_raw_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        build_token_file(), read_across_frames=True
    )
    dtypes = ("<u2", "<u2", "<u4", "<u2")
    assert reader.read() == b"".join(
        np.array(ids, dtype).tobytes()
        for (_, ids), dtype in zip(TOKENIZED_DOCS, dtypes)
    )


def test_detects_corruption_and_still_reads_intact_frames():
    # Deliberately corrupt the file.
    data = bytearray(build_token_file())
    data[12] ^= 1
    reader = TokenFileReader(io.BytesIO(data))
    assert [reader.read(frame).tolist() for frame in (3, 2, 1)] == [
        ids for _, ids in TOKENIZED_DOCS[:0:-1]
    ]
    with pytest.raises(CorruptTokenFileError):
        reader.read(0)
    data[-90] ^= 1
    for corrupt_data in (data, build_token_file()[:-1], b""):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(corrupt_data))


def test_query_matches_reference_tokenizer(spark, small_dir):
    expected, start = Counter(), 0
    for row in (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    ):
        ids = np.array([*reference_token_ids(WORD_BPE_FILE, row.text), 2], "<u4")
        expected[row.doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert row_multiset(queries.stored_tokens(spark, small_dir)) == expected


def test_edge_case_rows_selective_reads_and_orphan_files(spark, tmp_path):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (20, "twice"), (20, "twice")]
    rows += [
        (30, random_text("long", 60_000)),
        *((n, random_text(n, 9)) for n in range(40, 90)),
    ]
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(WORD_BPE_FILE, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    output_dir = tmp_path / "token files"
    docs = make_documents(spark, rows[::-1])
    write_token_files(
        docs, str(output_dir), resolve_tokenizer_path(WORD_BPE_FILE), 2, file_tokens=60
    )
    (output_dir / "tokens-000000-0000-of-a-lost-task.zst").write_bytes(b"half")

    assert row_multiset(read_token_files(spark, str(output_dir))) == Counter(expected)
    requested_ids_df = spark.createDataFrame(
        [(0,), (20,), (77,), (77,), (999,), (None,)], "doc_id long"
    )
    expected_subset = Counter(row for row in expected if row[0] in (0, 20, 77))
    assert (
        row_multiset(read_token_files(spark, str(output_dir), requested_ids_df))
        == expected_subset
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs, str(output_dir), resolve_tokenizer_path(WORD_BPE_FILE), 2
        )


def test_empty_input(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_BPE_FILE),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
