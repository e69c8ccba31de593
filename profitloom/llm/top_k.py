"""Exact top-k inner-product search with block-max pruning.

Each dimension is a term. Rows are split into blocks of consecutive ids, and each block stores a
forward index (its rows' term weights) and each term's min and max. For a query, these give an upper
bound on every score in the block. Blocks are scored in descending bound order until the bound falls
below the k-th score. See Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024).

Blocks are grouped into shards and queries into batches, both of bounded size. A task searches one
shard for one batch, so neither side is ever broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from profitloom.operators.ranking import rank_all
from profitloom.operators.sizing import shuffle_partitions

_HIT_COLUMNS = ["query_id", "vec_id", "score"]
_NO_SCORE = np.iinfo(np.int64).min
_INT64_MAX = np.iinfo(np.int64).max
_SHARD_WEIGHTS = 2**22
_BATCH_WEIGHTS = 2**20
_MIN_SHARD_ROWS = 2048
# Number of queries searched together, and number of blocks scored per query between pruning checks.
_QUERIES_PER_BATCH = 32
_BLOCKS_PER_BATCH = 8


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if non-finite or over 63 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Clip to the int64 range that is safe to negate. This is monotonic, so bounds stay valid."""
    return values.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64, copy=False)


def _to_padded_matrix(vectors: pa.ChunkedArray, num_terms: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), num_terms), np.int64)
    has_value = np.arange(num_terms) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = _clip_to_int64(vectors.flatten().to_numpy())
    return matrix


@dataclass(frozen=True)
class Hits:
    """Top-k results for each query as parallel arrays, plus the number of blocks scored."""

    query_ids: np.ndarray
    row_ids: np.ndarray
    scores: np.ndarray
    blocks_scored: int


class BlockMaxIndex:
    """Block-max index over a single non-empty shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        order = np.argsort(ids, kind="stable")
        positions = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        # Pad the last block by repeating its last row, which leaves its min and max unchanged.
        rows = order[np.minimum(positions, len(ids) - 1)]
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._filler = positions >= len(ids)
        # Negative query weights need the term's minimum, stored as the maximum of the negated term.
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self._heaviest = float(self._maxima.max())

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Hits:
        """Return the ``k`` highest-scoring rows per query, breaking ties by smaller id."""
        # Fall back to Python's arbitrary-precision integers if the sums might overflow.
        if (
            np.abs(queries).sum(axis=1, dtype=float).max() * self._heaviest
            > _INT64_MAX / 2
        ):
            queries = queries.astype(object)
        bounds = _clip_to_int64(
            np.hstack([queries, -queries]).clip(min=0) @ self._maxima.T
        )
        block_order = np.argsort(-bounds, axis=1)
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros_like(scores)
        active, blocks_scored = np.arange(len(queries)), 0
        for start in range(0, block_order.shape[1], _BLOCKS_PER_BATCH):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, block_order[active, start]] >= scores[active, -1]
            ]
            if not len(active):
                break
            blocks = block_order[active, start : start + _BLOCKS_PER_BATCH]
            blocks_scored += blocks.size
            new_scores = _clip_to_int64(
                np.einsum("qbrt,qt->qbr", self._forward[blocks], queries[active])
            )
            is_self_match = skip_own & (
                self._ids[blocks] == query_ids[active, None, None]
            )
            new_scores[is_self_match | self._filler[blocks]] = _NO_SCORE
            all_scores = np.hstack(
                [scores[active], new_scores.reshape(len(active), -1)]
            )
            all_ids = np.hstack(
                [ids[active], self._ids[blocks].reshape(len(active), -1)]
            )
            top_indices = np.lexsort((all_ids, ~all_scores))[:, :k]
            scores[active] = np.take_along_axis(all_scores, top_indices, axis=1)
            ids[active] = np.take_along_axis(all_ids, top_indices, axis=1)
        is_hit = scores != _NO_SCORE
        return Hits(
            np.repeat(query_ids, is_hit.sum(axis=1)),
            ids[is_hit],
            scores[is_hit],
            blocks_scored,
        )


def _search_shard(
    candidates: pa.Table,
    queries: pa.Table,
    num_terms: int,
    k: int,
    skip_own: bool,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    if not len(candidates):
        return
    matrix = _to_padded_matrix(candidates["vector"], num_terms)
    index = BlockMaxIndex(candidates["vec_id"].to_numpy(), matrix, block_rows)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        weights = _to_padded_matrix(batch["vector"], num_terms)
        hits = index.search(batch["query_id"].to_numpy(), weights, k, skip_own)
        yield pa.record_batch(
            [hits.query_ids, hits.row_ids, hits.scores], names=_HIT_COLUMNS
        )


def _filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    """Keep rows that have an id and a vector with no null weights."""
    typed = df.select(col(key).cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col(key).isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    num_rows, num_terms = df.agg(F.count("*"), F.max(size("vector"))).first()
    return num_rows, num_terms or 1


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = False,
    block_rows: int = 16,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. ``vectors`` has ``vec_id`` and
    ``queries`` has ``query_id``, each with an integer ``vector``; see `quantize`. Ties go to the
    smaller ``vec_id``. ``skip_own`` excludes rows with the same id as the query. Pruning is most
    effective when rows with neighboring ids are similar.

    Rows with a null id, vector or weight are dropped. Weights and scores are exact up to a
    magnitude of 2^63 - 1 and saturate beyond that. Short or empty vectors are zero-padded.
    Duplicate candidates get consecutive ranks, while a duplicate query id is searched once, using
    its largest vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and block_rows must be positive")
    valid_vectors = _filter_valid_vectors(vectors, "vec_id")
    ranking = rank_all(valid_vectors, ["vec_id", xxhash64("vector")], "place")
    unique_queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.max("vector").alias("vector"))
    )
    num_queries, num_query_terms = _get_matrix_shape(unique_queries)
    num_terms = max(num_query_terms, _get_matrix_shape(ranking.rows)[1])

    target_shard_rows = max(
        _MIN_SHARD_ROWS, math.ceil(ranking.size / shuffle_partitions(vectors))
    )
    shard_rows = min(target_shard_rows, math.ceil(_SHARD_WEIGHTS / num_terms))
    num_shards = max(1, math.ceil(ranking.size / shard_rows))
    num_batches = max(1, math.ceil(num_queries * num_terms / _BATCH_WEIGHTS))
    shard = floor((col("place") - 1) / shard_rows).alias("shard")
    batch = pmod(xxhash64("query_id"), lit(num_batches)).alias("batch")
    sharded_vectors = ranking.rows.select(
        "vec_id", "vector", shard, _explode_range(num_batches).alias("batch")
    )
    batched_queries = unique_queries.select(
        "query_id", "vector", _explode_range(num_shards).alias("shard"), batch
    )

    def search(candidates: pa.Table, query_batch: pa.Table) -> pa.Table:
        hit_batches = _search_shard(
            candidates, query_batch, num_terms, k, skip_own, block_rows
        )
        return pa.Table.from_batches(
            hit_batches, pa.schema(dict.fromkeys(_HIT_COLUMNS, pa.int64()))
        )

    cogrouped = sharded_vectors.groupBy("shard", "batch").cogroup(
        batched_queries.groupBy("shard", "batch")
    )
    hits = cogrouped.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
