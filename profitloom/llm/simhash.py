"""Near-duplicate document detection using SimHash fingerprints and a Gray-order index.

Two fingerprints within Hamming distance k match exactly on one of k + 1 disjoint bit ranges. Each
distinct fingerprint is therefore indexed k + 1 times, rotated so that each range is the prefix once.
The prefix identifies a bucket (``stretch``), a contiguous range of the Gray order whose `GrayIndex`
is built and searched by a single task. Oversized buckets are split into tiles of bounded size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from profitloom.llm.batches import iter_groups
from profitloom.llm.clustering import find_connected_components, explode_tiles
from profitloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    select_unique_docs,
    doc_sort_key,
)
from profitloom.llm.gray_index import GrayIndex
from profitloom.operators.forests import merge_links
from profitloom.operators.joins import lookup
from profitloom.storage.workspace import materialize, temporary_tables

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**16
# Target number of fingerprints per bucket, provided enough prefix bits are available.
_STRETCH_SIZE = 1024


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text, as defined in `find_near_duplicates`."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS, simhash(col("text").cast("binary")).alias("node")
    )


def _rotate_left(codes: np.ndarray, rotation: int) -> np.ndarray:
    return codes << np.uint64(rotation % _FINGERPRINT_BITS) | codes >> np.uint64(
        -rotation % _FINGERPRINT_BITS
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's matches, so dense clusters emit at most one edge per node."""
    for tile in iter_groups(batches, "tile"):
        rotation = tile["turn"][0].as_py()
        codes = _rotate_left(tile["node"].to_numpy().view(np.uint64), rotation)
        is_probe = tile["side"].to_numpy(zero_copy_only=False)
        if is_probe.all():
            continue
        index = GrayIndex(codes[~is_probe])
        codes = np.concatenate([index.codes, codes[is_probe]])
        num_indexed = len(index.codes)
        if is_probe.any():
            upper_bounds = np.where(np.arange(len(codes)) < num_indexed, 0, num_indexed)
        else:
            upper_bounds = np.arange(num_indexed)
        roots = np.arange(len(codes))
        for query_indices, match_indices in index.search(codes, limit, upper_bounds):
            roots = merge_links(roots, query_indices, match_indices)
        nodes = _rotate_left(codes, -rotation).view(np.int64)
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _explode_rotation_buckets(num_nodes: int, max_distance: int) -> Column:
    """Explode a fingerprint into one row per rotation (``turn``), with its bucket (``stretch``)."""
    range_bits = _FINGERPRINT_BITS // (max_distance + 1)
    prefix_bits = min(
        range_bits, 32, math.ceil(math.log2(max(2, num_nodes / _STRETCH_SIZE)))
    )

    def build_bucket_struct(rotation: int) -> Column:
        prefix = shiftrightunsigned(
            shiftleft("node", rotation), _FINGERPRINT_BITS - prefix_bits
        )
        return struct(
            lit(rotation).alias("turn"),
            (prefix * _FINGERPRINT_BITS + rotation).alias("stretch"),
        )

    return inline(
        array(*(build_bucket_struct(i * range_bits) for i in range(max_distance + 1)))
    )


def find_hamming_components(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``component`` of each distinct 64-bit ``node`` within ``max_distance`` bits of another.

    ``nodes`` is read more than once, so it should be materialized.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    num_nodes = nodes.count()
    entries = nodes.select("node", _explode_rotation_buckets(num_nodes, max_distance))
    block_size = 2 * max(
        _STRETCH_SIZE, num_nodes >> (_FINGERPRINT_BITS // (max_distance + 1))
    )
    block_counts = entries.groupBy("stretch").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    oversized_buckets = materialize(
        block_counts.filter(col("blocks") > 1), "crowded-stretches"
    )
    num_blocks = coalesce("blocks", lit(1))
    tiles = lookup(entries, oversized_buckets, "stretch", spread_by=["node"]).select(
        "node",
        "turn",
        explode_tiles(col("stretch"), pmod(xxhash64("node"), num_blocks), num_blocks),
    )
    search = partial(_search_tiles, limit=max_distance)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return find_connected_components(
        sorted_tiles.mapInArrow(search, "one long, other long")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint (``node``) and its component's canonical document (``first``)."""
    fingerprints = materialize(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    with temporary_tables(docs.sparkSession) as materialize_result:
        first_doc = F.min(
            struct(doc_sort_key().alias("seniority"), *DOC_KEY_COLUMNS)
        ).alias("first")
        nodes = materialize(
            fingerprints.groupBy("node").agg(first_doc), "distinct-fingerprints"
        )
        members = find_hamming_components(nodes, max_distance).join(nodes, "node")
        members = materialize(members, "linked-fingerprints")
        first_per_component = members.groupBy("component").agg(
            F.min("first").alias("first")
        )
        resolved_members = lookup(
            members.drop("first"), first_per_component, "component", spread_by=["node"]
        )
        candidates = nodes.unionByName(resolved_members.drop("component"))
        canonical_docs = materialize_result(
            candidates.groupBy("node").agg(F.min("first").alias("first")), "classes"
        )
    return lookup(fingerprints, canonical_docs, "node", spread_by=DOC_KEY_COLUMNS)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_words``
    words is hashed with XXH64 (seed 42), and a fingerprint bit is set if it is set in more than half
    of the hashes. Fingerprints within Hamming distance ``max_distance`` are connected, and each
    connected component is identified by its smallest document id.

    Texts with fewer words form a single shingle. Null, empty and blank texts have fingerprint zero,
    which is matched like any other. Long texts are not truncated. A component's id is null only if
    all of its document ids are null. Duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id",
        lower(lpad(F.hex("node"), _FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component: the one with the smallest id."""
    assignments = _assign_components(docs, shingle_words, max_distance)
    is_canonical = struct(*DOC_KEY_COLUMNS) == struct("first.doc_id", "first.version")
    return select_unique_docs(docs, assignments.filter(is_canonical))
