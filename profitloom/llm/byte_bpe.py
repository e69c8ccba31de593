"""Byte-level BPE encoding and decoding, implemented as DuckDB SQL that runs inside each task.

A task splits its texts into words and explodes each distinct word into one row per byte. A
recursive query joins adjacent tokens to the merge table and merges each word's leftmost lowest-rank
pair until none remain. Decoding joins ids to the vocabulary and concatenates the tokens in order.
"""

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from profitloom.llm.batches import (
    rebatch_by_size,
    to_list_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    run_starts,
)
from profitloom.llm.corpus import select_keyed_text

# The pre-tokenization pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 16 * 2**20
_ROWS_PER_QUERY = 2**18
_LONG_WORD_BYTES = 64

# Tokens are hex-encoded because DuckDB concatenates text but not blobs. A token's id is its rank,
# and two tokens can merge if their concatenation is also in the vocabulary.
_CREATE_TABLES_SQL = """
CREATE TABLE vocabulary AS SELECT id, bytes, hex(bytes) AS spelling FROM ranks;
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS next, whole.id AS rank, octet_length(whole.bytes)::INT AS size
FROM (SELECT *, unnest(range(2, length(spelling), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.spelling = whole.spelling[:cut]
JOIN vocabulary AS tail ON tail.spelling = whole.spelling[cut + 1:];
"""

# Each row is a token covering the byte range [`start`, `stop`), plus the id of the next token.
# The right row of a pair becomes the merged token, since it already has the correct `next`.
_MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, next, false AS done FROM letters
    UNION ALL
    SELECT
        word,
        if(state.stop = best.stop, best.start, state.start),
        state.stop,
        if(state.stop = best.stop, best.rank, token),
        if(state.stop = best.start, best.rank, next),
        best.rank IS NULL
    FROM state LEFT JOIN (
        SELECT
            word,
            min(rank) AS rank,
            (min((rank::BIGINT << 32) + start) & 4294967295)::INT AS start,
            (min((rank::BIGINT << 32) + start + size) & 4294967295)::INT AS stop
        FROM state JOIN merges USING (token, next)
        WHERE NOT done
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT done AND state.start IS DISTINCT FROM best.start
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

# Merging one pair per iteration takes quadratic time on long words. In a trained vocabulary a merge
# only enables merges of higher rank, so after the leftmost pair the next iterations would merge its
# other occurrences from left to right. This query merges them all in a single iteration.
_MERGE_OCCURRENCES_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, token, next, false AS done FROM letters
    UNION ALL (
        WITH ranked AS (
            SELECT
                word, start, token, rank,
                min(rank) OVER (PARTITION BY word) AS best,
                row_number() OVER (PARTITION BY word ORDER BY start) AS place
            FROM state LEFT JOIN merges USING (token, next)
            WHERE NOT done
        ), chosen AS (
            -- Of overlapping occurrences, as in "aaaa", every other one is contracted.
            SELECT *, (place - max(if(rank = best, 0, place)) OVER so_far) % 2 = 1 AS contracts
            FROM ranked
            WINDOW so_far AS (PARTITION BY word ORDER BY start ROWS UNBOUNDED PRECEDING)
        ), contracted AS (
            SELECT word, start, if(contracts, rank, token) AS token, best
            FROM chosen
            QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY start)
        )
        SELECT word, start, token, lead(token) OVER (PARTITION BY word ORDER BY start), best IS NULL
        FROM contracted
    )
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

_DECODE_SQL = """
SELECT
    row,
    if(count(spelling) = count(*), unhex(string_agg(spelling, '' ORDER BY place)), NULL) AS decoded
FROM tokens LEFT JOIN vocabulary USING (id)
GROUP BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    # A line with only a rank defines the empty token, which no text can produce.
    ranks = {base64.b64decode(b"".join(token)): int(rank) for *token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it can't encode every text"
        )
    return ranks


def _iter_query_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Split items into contiguous slices whose sizes total about `_ROWS_PER_QUERY` rows each."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // _ROWS_PER_QUERY).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


class Codec:
    """A BPE encoder and decoder backed by an in-memory, single-threaded DuckDB database."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        table = pa.table(
            {"bytes": list(ranks), "id": pa.array(ranks.values(), pa.int32())}
        )
        self._database.register("ranks", table)
        self._database.execute(_CREATE_TABLES_SQL)

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *_: object) -> None:
        self._database.close()

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()

    def _contract(self, sql: str, words: pa.Array, indices: np.ndarray) -> pa.Table:
        data, offsets = to_bytes_and_offsets(words.take(indices))
        tokens = self._byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": np.repeat(indices, np.diff(offsets)),
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "next": next_tokens,
        }
        return self._query(sql, letters=pa.table(columns))

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Return each word's token ids. Words in the vocabulary map directly to a single token."""
        vocab_ids = np.array([self._ranks.get(word, -1) for word in words], np.int32)
        sizes = np.array([len(word) for word in words], np.int64)
        indices = np.arange(len(words), dtype=np.int32)
        word_array = pa.array(words, pa.large_binary())
        results = [
            pa.table(
                {"word": indices[vocab_ids >= 0], "token": vocab_ids[vocab_ids >= 0]}
            )
        ]
        for sql, size_mask in (
            (_MERGE_LEFTMOST_SQL, (sizes > 0) & (sizes <= _LONG_WORD_BYTES)),
            (_MERGE_OCCURRENCES_SQL, sizes > _LONG_WORD_BYTES),
        ):
            to_merge = indices[size_mask & (vocab_ids < 0)]
            results += [
                self._contract(sql, word_array, to_merge[span])
                for span in _iter_query_slices(sizes[to_merge])
            ]
        word_ids, tokens = (
            column.to_numpy() for column in pa.concat_tables(results).columns
        )
        offsets = pa.array(
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words))), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, tokens[np.argsort(word_ids, kind="stable")]
        )

    def encode(self, texts: pa.Array, pattern: str) -> pa.ListArray:
        """Encode each UTF-8 text as token ids.

        ``pattern`` matches the words of a text and must not have capturing groups.
        """
        split = regex.compile(pattern).findall
        word_to_id = defaultdict(count().__next__)
        word_lists = (
            split(raw.as_py().decode(errors="replace"))
            for raw in texts.cast(pa.binary())
        )
        word_ids = [
            np.fromiter(map(word_to_id.__getitem__, words), np.int32)
            for words in word_lists
        ]
        occurrences = to_list_array(word_ids, np.int32)
        encoded = self._encode_words([word.encode() for word in word_to_id]).take(
            occurrences.values
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(occurrences.offsets), encoded.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = [b"" if valid else None for valid in id_lists.is_valid().to_pylist()]
        for span in _iter_query_slices(sizes):
            rows = np.repeat(
                np.arange(span.start, span.stop, dtype=np.int32), sizes[span]
            )
            positions = np.arange(len(rows), dtype=np.int32)
            tokens = pa.table(
                {"row": rows, "place": positions, "id": id_lists[span].flatten()}
            )
            for row, text in zip(
                *self._query(_DECODE_SQL, tokens=tokens).to_pydict().values()
            ):
                decoded[row] = text
        return pa.array(decoded, pa.binary())


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, matching tiktoken's ``encode_ordinary``.

    Null and empty texts produce an empty list, texts and words are never truncated, and invalid
    UTF-8 is replaced with U+FFFD. Null document ids and duplicate rows are preserved. Other columns
    are ignored, and empty input produces empty output. No shuffle is needed.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(ranks.value) as codec:
            for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
                ids = codec.encode(chunk["text"], pattern)
                encoded = pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})
                yield from (
                    encoded[span]
                    for span in _iter_query_slices(ids.value_lengths().to_numpy())
                )

    texts = select_keyed_text(docs).drop("version")
    return texts.mapInArrow(encode_partition, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for every row.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, decodes to
    null. Null document ids and duplicate rows are preserved; other columns are ignored.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(ranks.value) as codec:
            for batch in batches:
                yield batch.append_column("decoded", codec.decode(batch["ids"]))

    ids = encoded.select(
        encoded["doc_id"].cast("long"), encoded["ids"].cast("array<int>")
    )
    return ids.mapInArrow(
        decode_partition, "doc_id long, ids array<int>, decoded binary"
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run `encode` and `decode` in one pass, for verifying that a vocabulary is lossless.

    Returns ``doc_id``, ``ids`` packed as little-endian unsigned 32-bit integers, and ``decoded``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with Codec(ranks.value) as codec:
            for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
                ids = codec.encode(chunk["text"], pattern)
                for span in _iter_query_slices(ids.value_lengths().to_numpy()):
                    packed = [
                        row.values.to_numpy().astype("<u4").tobytes()
                        for row in ids[span]
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"][span],
                            "ids": pa.array(packed, pa.binary()),
                            "decoded": codec.decode(ids[span]),
                        }
                    )

    texts = select_keyed_text(docs).drop("version")
    return texts.mapInArrow(
        round_trip_partition, "doc_id long, ids binary, decoded binary"
    )
