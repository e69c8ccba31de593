"""Cross-document passage deduplication using MinHash LSH banding of paragraphs.

1. Compute MinHash keys for each document. Exact copies of an earlier document skip the search, and
   the remaining documents are reread only if their keys collide.
2. Deduplicate identical paragraphs. Verify candidates that share a band by exact Jaccard
   similarity, and group the verified pairs into connected components.
3. Match sliding word windows, since paragraph similarity misses a quotation inside an otherwise
   different paragraph. Each window acts as an extra paragraph with one MinHash, verified by equality.
4. Keep the text in the first document of each component or window, and remove it from the others.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    max_by,
    md5,
    pmod,
    struct,
    when,
    xxhash64,
)

from profitloom.llm.batches import rebatch_by_size, iter_groups, to_list_array
from profitloom.llm.clustering import find_connected_components, explode_tiles
from profitloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_doc_attributes,
    select_keyed_text,
    apply_text_edits,
    doc_sort_key,
    with_texts,
)
from profitloom.llm.minhash import MinHashMatcher
from profitloom.operators.forests import merge_links
from profitloom.operators.joins import lookup
from profitloom.storage.workspace import materialize, temporary_tables

_CHUNK_BYTES = 2**21
# Number of paragraphs from a bucket that are compared pairwise in one step.
_BLOCK_SIZE = 256

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_RANGE_KEY = [*DOC_KEY_COLUMNS, "start"]
_SKETCH_SCHEMA = "doc_id long, version long, digest string, words int, keys array<long>"
_COLLISION_SCHEMA = (
    "doc_id long, version long, window_starts array<int>, window_digests array<long>, "
    "paragraphs array<struct<start: int, stop: int, words: binary, bands: array<long>>>"
)
_RANGE_FIELDS = {"start": pa.int32(), "stop": pa.int32()}
_PARAGRAPHS_TYPE = pa.list_(
    pa.struct(_RANGE_FIELDS | {"words": pa.binary(), "bands": pa.list_(pa.int64())})
)
_EDIT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "words": pa.int32(),
        "spans": pa.list_(pa.struct(_RANGE_FIELDS)),
    }
)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], matching: MinHashMatcher
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        sketches = map(matching.sketch, chunk["text"].cast(pa.binary()).to_pylist())
        word_counts, keys = zip(
            *((len(sketch.hashes), sketch.keys().view(np.int64)) for sketch in sketches)
        )
        result = chunk.drop_columns("text").append_column(
            "words", pa.array(word_counts, pa.int32())
        )
        yield result.append_column("keys", to_list_array(keys, np.int64))


def _compute_sketches(docs: DataFrame, matching: MinHashMatcher) -> DataFrame:
    """Compute the word count, MinHash ``keys`` and ``is_copy`` flag for texts of at least ``min_words``."""
    texts = select_keyed_text(docs).withColumn("digest", md5("text"))
    sketches = texts.mapInArrow(
        partial(_sketch_batches, matching=matching), _SKETCH_SCHEMA
    )
    sketches = materialize(
        sketches.filter(col("words") >= matching.min_words), "minhashes"
    )
    with_first_doc = lookup(
        sketches,
        _find_first_doc_per_digest(sketches),
        "digest",
        spread_by=DOC_KEY_COLUMNS,
    )
    return with_first_doc.withColumn(
        "is_copy", (doc_sort_key() > col("first")).eqNullSafe(True)
    )


def _find_first_doc_per_digest(df: DataFrame) -> DataFrame:
    """Materialize the ``first`` document for each ``digest`` shared by multiple documents."""
    doc_bounds = df.groupBy("digest").agg(
        F.min(doc_sort_key()).alias("first"), F.max(doc_sort_key()).alias("last")
    )
    return materialize(doc_bounds.filter("first < last").drop("last"), "first-owners")


def _find_shared_keys(sketches: DataFrame) -> DataFrame:
    """Return the documents with MinHash collisions, along with their colliding ``keys``."""
    keys = sketches.select(*DOC_KEY_COLUMNS, explode("keys").alias("key"))
    shared_keys = keys.groupBy("key").count().filter("count > 1").select("key")
    collisions = lookup(
        keys,
        materialize(shared_keys, "keys"),
        "key",
        spread_by=DOC_KEY_COLUMNS,
        how="semi",
    )
    return collisions.groupBy(*DOC_KEY_COLUMNS).agg(collect_set("key").alias("keys"))


def _extract_collisions(
    batches: Iterator[pa.RecordBatch], matching: MinHashMatcher
) -> Iterator[pa.RecordBatch]:
    """Yield the windows and paragraphs that produced each document's shared keys."""
    for chunk in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        starts, digests, paragraphs = [], [], []
        for text, keys in zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["keys"]
        ):
            sketch, shared_keys = matching.sketch(text), keys.values.to_numpy()
            starts.append(
                np.flatnonzero(np.isin(sketch.window_keys.view(np.int64), shared_keys))
            )
            window_hashes = matching.run_hashes(sketch.hashes, matching.min_words)
            digests.append(window_hashes[starts[-1]].view(np.int64))
            shared_keys = set(shared_keys.tolist())
            paragraphs.append(
                [
                    (
                        paragraph.start,
                        paragraph.start + len(paragraph.words),
                        b" ".join(paragraph.words),
                        sorted(bands),
                    )
                    for paragraph in sketch.paragraphs
                    if (
                        bands := shared_keys.intersection(
                            paragraph.bands.view(np.int64).tolist()
                        )
                    )
                ]
            )
        result = chunk.select(DOC_KEY_COLUMNS).append_column(
            "window_starts", to_list_array(starts, np.int32)
        )
        result = result.append_column(
            "window_digests", to_list_array(digests, np.int64)
        )
        yield result.append_column("paragraphs", pa.array(paragraphs, _PARAGRAPHS_TYPE))


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], matching: MinHashMatcher
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the similar paragraph pairs in each tile."""
    for tile in iter_groups(batches, "tile"):
        is_right = tile["side"].to_numpy(zero_copy_only=False)
        left_indices = np.flatnonzero(~is_right)
        right_indices = np.flatnonzero(is_right) if is_right.any() else left_indices
        left_matches, right_matches = np.nonzero(
            matching.similar(tile["words"].to_pylist(), left_indices, right_indices)
        )
        roots = merge_links(
            np.arange(len(tile)),
            left_indices[left_matches],
            right_indices[right_matches],
        )
        if len(non_roots := np.flatnonzero(roots != np.arange(len(tile)))):
            nodes = tile["node"]
            yield pa.record_batch(
                {"one": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
            )


def _resolve_oversized_buckets(
    members: DataFrame, matching: MinHashMatcher
) -> tuple[DataFrame, DataFrame]:
    """Return verified edges and remaining comparison tiles for buckets larger than one block.

    Each member is first compared with the bucket's leader, its most frequent paragraph. Members that
    match are already connected and skip comparison with each other, so a large group of near
    duplicates takes linear time. Unmatched members are still compared with every member.
    """

    @arrow_udf("boolean")
    def matches_leader(paragraphs: pa.Array, leaders: pa.Array) -> pa.Array:
        left_indices = np.array([0])
        right_indices = np.array([1])
        pairs = zip(paragraphs.to_pylist(), leaders.to_pylist())
        return pa.array(
            [
                matching.similar(pair, left_indices, right_indices).item()
                for pair in pairs
            ],
            pa.bool_(),
        )

    leader = max_by(struct("node", "words"), struct("copies", "node")).alias("leader")
    with_leader = lookup(
        members, members.groupBy("bucket").agg(leader), "bucket", spread_by=["node"]
    )
    matched_leader = when(
        matches_leader("words", "leader.words"), col("leader.node")
    ).alias("other")
    comparisons = materialize(
        with_leader.select("bucket", "node", "words", matched_leader),
        "crowded-paragraphs",
    )

    is_matched = col("other").isNotNull()
    block_counts = comparisons.groupBy("bucket").agg(
        ceil(count_if(~is_matched) / _BLOCK_SIZE).alias("open"),
        ceil(count_if(is_matched) / _BLOCK_SIZE).alias("closed"),
    )
    candidates = lookup(
        comparisons,
        block_counts.filter("open > 0"),
        "bucket",
        spread_by=["node"],
        how="inner",
    )
    node_hash = xxhash64("node")
    unmatched_blocks = col("open")
    matched_blocks = col("closed")
    block = when(
        is_matched, unmatched_blocks + pmod(node_hash, matched_blocks)
    ).otherwise(pmod(node_hash, unmatched_blocks))
    blocks_to_compare = when(is_matched, unmatched_blocks).otherwise(
        unmatched_blocks + matched_blocks
    )
    return (
        comparisons.filter(is_matched).select(col("node").alias("one"), "other"),
        candidates.select(
            "node", "words", explode_tiles(col("bucket"), block, blocks_to_compare)
        ),
    )


def _find_similar_paragraphs(
    paragraphs: DataFrame, matching: MinHashMatcher
) -> DataFrame:
    """Return enough verified edges to connect all similar paragraphs that share a band."""
    entries = paragraphs.select("node", explode("bands").alias("band"))
    # The bucket id is a hash of its members, so bands with the same members are verified only once.
    bands = entries.groupBy("band").agg(
        bit_xor(xxhash64("node")).alias("bucket"), count("*").alias("size")
    )
    bands = materialize(bands.filter("size > 1"), "bands")
    memberships = lookup(
        entries, bands, "band", spread_by=["node"], how="inner"
    ).groupBy("node")
    memberships = memberships.agg(
        collect_set(struct("bucket", "size")).alias("buckets")
    )
    members = materialize(
        paragraphs.drop("bands").join(memberships, "node"), "bucket-members"
    )
    members = members.select("node", "words", "copies", inline("buckets"))

    fits_in_block = col("size") <= _BLOCK_SIZE
    tiles = members.filter(fits_in_block).select(
        "node", "words", explode_tiles(col("bucket"), lit(0), lit(1))
    )
    edges = paragraphs.select(
        col("node").alias("one"), col("node").alias("other")
    ).limit(0)
    if not bands.filter(~fits_in_block).isEmpty():
        edges, extra_tiles = _resolve_oversized_buckets(
            members.filter(~fits_in_block), matching
        )
        tiles = tiles.unionByName(extra_tiles)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return edges.union(
        sorted_tiles.mapInArrow(partial(_verify_tiles, matching=matching), edges.schema)
    )


def _find_duplicate_paragraphs(
    collisions: DataFrame, matching: MinHashMatcher
) -> DataFrame:
    occurrences = collisions.select(*DOC_KEY_COLUMNS, inline("paragraphs")).withColumn(
        "node", md5("words")
    )
    paragraphs = occurrences.groupBy("node").agg(
        F.min(doc_sort_key()).alias("first"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("words", "bands")),
    )
    paragraphs = materialize(paragraphs, "paragraphs")
    first_per_node = paragraphs.select("node", "first")
    members = find_connected_components(
        _find_similar_paragraphs(paragraphs, matching)
    ).join(first_per_node, "node")
    members = materialize(members, "linked-paragraphs")
    first_per_component = members.groupBy("component").agg(
        F.min("first").alias("first")
    )
    resolved_members = lookup(
        members.drop("first"), first_per_component, "component", spread_by=["node"]
    )
    canonical_docs = first_per_node.unionByName(
        resolved_members.drop("component")
    ).groupBy("node")
    canonical_docs = canonical_docs.agg(F.min("first").alias("first"))
    with_first_doc = lookup(
        occurrences.drop("words", "bands"),
        canonical_docs,
        "node",
        spread_by=DOC_KEY_COLUMNS,
        how="inner",
    )
    return with_first_doc.filter(doc_sort_key() > col("first")).select(
        *_RANGE_KEY, "stop"
    )


def _find_duplicate_windows(collisions: DataFrame, window_size: int) -> DataFrame:
    pairs = inline(arrays_zip("window_starts", "window_digests")).alias(
        "start", "digest"
    )
    windows = collisions.select(*DOC_KEY_COLUMNS, pairs)
    with_first_doc = lookup(
        windows,
        _find_first_doc_per_digest(windows),
        "digest",
        spread_by=_RANGE_KEY,
        how="inner",
    )
    # Windows that start fewer than window_size words apart overlap, so they merge into one range.
    start_bucket = floor(col("start") / window_size)
    merged = with_first_doc.filter(doc_sort_key() > col("first")).groupBy(
        *DOC_KEY_COLUMNS, start_bucket
    )
    merged = merged.agg(
        F.min("start").alias("start"), (F.max("start") + window_size).alias("stop")
    )
    return merged.select(*_RANGE_KEY, "stop")


def _find_ranges_to_remove(docs: DataFrame, matching: MinHashMatcher) -> DataFrame:
    """Materialize the word ``ranges`` to remove from each affected document."""
    spark = docs.sparkSession
    with temporary_tables(spark) as materialize_result:
        with temporary_tables(spark) as materialize_step:
            sketches = materialize(_compute_sketches(docs, matching), "sketches")
            exact_copies = materialize_step(
                sketches.filter("is_copy").select(*DOC_KEY_COLUMNS, "words"),
                "whole-copies",
            )
            candidates = materialize_step(
                _find_shared_keys(sketches.filter("NOT is_copy")), "suspects"
            )
        extract = partial(_extract_collisions, matching=matching)
        collisions = with_texts(candidates, docs).mapInArrow(extract, _COLLISION_SCHEMA)
        collisions = materialize(collisions, "collisions")
        with temporary_tables(spark) as materialize_step:
            paragraphs = materialize_step(
                _find_duplicate_paragraphs(collisions, matching), "repeated-paragraphs"
            )
        removals = paragraphs.union(
            _find_duplicate_windows(collisions, matching.min_words)
        )
        removals = removals.union(
            exact_copies.select(*DOC_KEY_COLUMNS, lit(0), "words")
        )
        ranges = collect_set(array("start", "stop")).alias("ranges")
        return materialize_result(
            removals.groupBy(*DOC_KEY_COLUMNS).agg(ranges), "removals"
        )


def remove_word_ranges(
    text: str, ranges: np.ndarray
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove the words in the given (start, stop) ranges, which may overlap.

    Return the remaining text, the number of words removed, and their character spans. Whitespace is
    kept on whichever side of a span has more line breaks, to preserve paragraph boundaries.
    """
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=len(word_spans) + 1) for bounds in ranges.T
    )
    is_removed = np.cumsum(start_counts - stop_counts) > 0
    parts, removed_spans, cursor = [], [], 0
    for start_word, stop_word in (
        np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).tolist()
    ):
        start = word_spans[start_word][0]
        stop = word_spans[stop_word - 1][1]
        removed_spans.append((start, stop))
        prev_stop = word_spans[start_word - 1][1] if start_word else 0
        next_start = (
            word_spans[stop_word][0] if stop_word < len(word_spans) else len(text)
        )
        more_newlines_after = text.count("\n", stop, next_start) > text.count(
            "\n", prev_stop, start
        )
        if stop_word == len(word_spans) or (start_word and more_newlines_after):
            start = prev_stop
        else:
            stop = next_start
        parts.append(text[cursor:start])
        cursor = stop
    return "".join([*parts, text[cursor:]]), int(is_removed.sum()), removed_spans


def _apply_passage_removals(docs: DataFrame, matching: MinHashMatcher) -> DataFrame:
    @arrow_udf("text binary, words int, spans array<struct<start: int, stop: int>>")
    def remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        edits = [None] * len(texts)
        for i in np.flatnonzero(texts.is_valid()).tolist():
            bounds = ranges[i].values.flatten().to_numpy().reshape(-1, 2)
            text, *removal_stats = remove_word_ranges(
                texts[i].as_py().decode(errors="surrogateescape"), bounds
            )
            edits[i] = (text.encode(errors="surrogateescape"), *removal_stats)
        return pa.array(edits, _EDIT_TYPE)

    text_to_edit = when(col("ranges").isNotNull(), col("row.text").cast("binary"))
    docs_with_ranges = join_doc_attributes(docs, _find_ranges_to_remove(docs, matching))
    return docs_with_ranges.select(
        "row", remove_ranges(text_to_edit, "ranges").alias("edit")
    ).select(
        "row",
        coalesce(col("edit.text").cast("string"), "row.text").alias("text"),
        coalesce("edit.words", lit(0)).alias("removed_words"),
        coalesce("edit.spans", array()).alias("removed_spans"),
    )


def find_duplicate_passages(
    docs: DataFrame, matching: MinHashMatcher = MinHashMatcher()
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``removed_words`` and ``removed_spans``.

    A passage is kept in the document with the smallest id, and duplicates within a single document
    are ignored. Spans are zero-based character offsets into the original text, with an exclusive
    ``stop``. Shingles and windows are compared by 64-bit hashes.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows
    with the same id are treated as one document, and rows with a null id form one document that
    sorts last. Duplicate rows are preserved and receive the same edits. Other columns are ignored,
    and empty input produces empty output.
    """
    return _apply_passage_removals(docs, matching).select(
        "row.doc_id", "text", "removed_words", "removed_spans"
    )


def remove_duplicate_passages(
    docs: DataFrame, matching: MinHashMatcher = MinHashMatcher()
) -> DataFrame:
    """Apply the edits from `find_duplicate_passages`, keeping all columns; see `apply_text_edits`."""
    return apply_text_edits(
        _apply_passage_removals(docs, matching), col("removed_words") > 0
    )
