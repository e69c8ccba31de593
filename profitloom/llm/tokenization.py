"""Tokenization with the ``tokenizers`` library, caching token ids to avoid re-encoding words."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from profitloom.llm.batches import (
    rebatch_by_size,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
)

_CHUNK_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256

# Texts used to check whether a tokenizer encodes the words from `find_word_offsets` independently.
_PROBE_TEXTS = [
    "One of the words, in the end. Don't  split\n\nthis 12.5, or e.g. a.b,c ÉTÉ  x ",
    " New York is a city . ..., of the United States.\tΟΔΟΣ. 中文 字",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets where UTF-8 texts can be split without changing word-based tokenization.

    Texts are split before a space that follows a non-whitespace character, and between an ASCII
    letter and a period or comma. All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_non_whitespace = data > ord(" ")
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (next_bytes == ord(" "))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Tokenizer wrapper that caches token ids per word and matches the output of full-text encoding.

    Special token strings are treated as ordinary text, and truncation and padding are disabled.
    Falls back to full-text encoding if the tokenizer's tokens span word boundaries.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._by_words = True
        expected_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in _PROBE_TEXTS
        ]
        token_ids, offsets = self.encode(pa.array(_PROBE_TEXTS))
        self._by_words = expected_ids == [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ]

    def _ask_library(self, words: list[bytes]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode(errors="replace")
                for word in words[batch_start : batch_start + _WORDS_PER_CALL]
            ]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoded.ids, "<u4").tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from (
                packed_ids[start:stop]
                for start, stop in zip(byte_offsets, byte_offsets[1:])
            )

    def _packed_ids(self, words: list[bytes]) -> pa.LargeBinaryArray:
        packed_ids = list(map(self._known.get, words))
        cache_misses = [
            i for i, token_ids in enumerate(packed_ids) if token_ids is None
        ]
        for i, token_ids in zip(
            cache_misses, self._ask_library([words[i] for i in cache_misses])
        ):
            packed_ids[i] = token_ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[words[i]] = token_ids
        return pa.array(packed_ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        data, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = (
            find_word_offsets(data, text_offsets)
            if self._by_words
            else np.unique(text_offsets)
        )
        words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        ids_by_word = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed_ids, byte_offsets = to_bytes_and_offsets(ids_by_word.take(words.indices))
        return (
            packed_ids.view("<u4"),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )


class BroadcastTokenizer:
    """Tokenizer that is read once, broadcast to executors, and appends ``end_id`` to each document."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._end_id = end_id
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column on an executor, yielding (chunk, token ids, text offsets)."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(worker_state["definition"])
        for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            token_ids, offsets = worker_state["encoder"].encode(chunk["text"])
            terminated_ids = np.insert(token_ids, offsets[1:], self._end_id)
            yield chunk, terminated_ids, offsets + np.arange(len(offsets))
