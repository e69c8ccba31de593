"""Exact deduplication using sharded cuckoo-filter indexes.

Documents are partitioned by digest into shards of bounded size, and each shard replays its inserts
and deletes through a `ContentIndex`. Heavily duplicated texts are salted across many shards. Each
task forwards their content once to a second index, which merges the partial groups.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, pmod, when, xxhash64

from profitloom.llm.corpus import doc_key_exprs, select_unique_docs, text_or_empty
from profitloom.llm.cuckoo import ContentIndex, ContentEntry
from profitloom.operators.joins import lookup, salt_hot_keys
from profitloom.operators.sizing import estimate_partition_count, shuffle_partitions
from profitloom.storage.workspace import materialize

# Target compressed input size per shard. A task holds a shard's distinct content in memory.
_SHARD_BYTES = 4 * 2**20
_SHARDS_PER_PARTITION = 16
_ROWS_PER_BATCH = 5000

_MEMBER_SCHEMA = (
    "doc_id long, version long, keep_id long, group_size long, kept boolean, digest binary, "
    "part string, content binary"
)
_MEMBER_TYPES = [pa.int64()] * 4 + [pa.bool_(), pa.binary(), pa.string(), pa.binary()]
_MERGED_SCHEMA = "part string, whole_keep_id long, whole_size long, part_stays boolean"
_MERGED_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.bool_()]


def _to_record_batch(
    rows: list[tuple], schema: str, types: list[pa.DataType]
) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(",")]
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
    ]
    return pa.record_batch(columns, names=names)


def _rows(batch: pa.RecordBatch, *names: str) -> Iterable[tuple]:
    return zip(*(batch[name].to_pylist() for name in names))


def _max_by_doc_id(doc_keys: Iterable[tuple]) -> tuple:
    """Return the key with the largest document id (its first field). Null ids sort lowest."""
    return max(
        doc_keys,
        key=lambda doc_key: (doc_key[0] is not None, doc_key[0] or 0, doc_key[1:]),
    )


def _replay_changes(changes: Iterable[tuple]) -> dict[ContentEntry, Counter]:
    """Apply a shard's changes and return each content entry's live row counts by document key."""
    index = ContentIndex()
    live_docs = defaultdict(Counter)
    for _, digest, content, deleted, *doc_key in changes:
        doc_key = tuple(doc_key)
        if not deleted:
            live_docs[index.insert(digest, content)][doc_key] += 1
        elif (entry := index.find(digest, content)) and live_docs[entry][doc_key]:
            live_docs[entry][doc_key] -= 1
            index.delete(entry)
    return {
        entry: +doc_counts for entry, doc_counts in live_docs.items() if entry.holders
    }


def _iter_group_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each live row with its duplicate group.

    For salted texts, this is the task's partial group, identified by ``part``.
    """
    partition_id = TaskContext.get().partitionId()
    names = ("shard", "digest", "content", "deleted", "doc_id", "version")
    changes = chain.from_iterable(_rows(batch, *names) for batch in batches)
    # Few texts are salted, so all salted shards in a task can share one index.
    for shard, shard_changes in groupby(changes, key=lambda change: max(change[0], -1)):
        for group_index, (entry, doc_counts) in enumerate(
            _replay_changes(shard_changes).items()
        ):
            survivor = _max_by_doc_id(doc_counts)
            doc_counts[survivor] -= 1
            partial_id = f"{partition_id}/{group_index}" if shard < 0 else None
            group = (survivor[0], entry.holders)
            yield *survivor, *group, True, entry.digest, partial_id, partial_id and entry.content
            for duplicate in doc_counts.elements():
                yield *duplicate, *group, False, entry.digest, partial_id, None


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    members = _iter_group_members(batches)
    while rows := list(islice(members, _ROWS_PER_BATCH)):
        yield _to_record_batch(rows, _MEMBER_SCHEMA, _MEMBER_TYPES)


def _merge_salted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = ContentIndex()
    partial_groups = defaultdict(dict)
    for batch in batches:
        candidates = _rows(
            batch, "digest", "content", "group_size", "doc_id", "version", "part"
        )
        for digest, content, size, *candidate in candidates:
            partial_groups[index.insert(digest, content)][tuple(candidate)] = size
    for sizes in partial_groups.values():
        survivor, total_size = _max_by_doc_id(sizes), sum(sizes.values())
        rows = [
            (candidate[-1], survivor[0], total_size, candidate == survivor)
            for candidate in sizes
        ]
        yield _to_record_batch(rows, _MERGED_SCHEMA, _MERGED_TYPES)


def _add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Unlike Spark's lower(), bytes.lower() only changes A-Z.
        contents = [text.lower() for text in batch["content"].to_pylist()]
        digests = [hashlib.sha256(content).digest() for content in contents]
        batch = batch.set_column(0, "content", pa.array(contents, pa.binary()))
        yield batch.append_column("digest", pa.array(digests, pa.binary()))


def _shard_changes(docs: DataFrame, deleted: Column, order: Column) -> DataFrame:
    changes = docs.select(
        text_or_empty().cast("binary").alias("content"),
        *doc_key_exprs(),
        coalesce(deleted, lit(False)).alias("deleted"),
        order.alias("turn"),
    )
    schema = changes.withColumn("digest", col("content")).schema
    # Salt on the document key only, so that a row's duplicates and deletes land in the same shard.
    salted = salt_hot_keys(
        changes,
        "digest",
        ["doc_id", "version"],
        lambda df: df.mapInArrow(_add_digests, schema),
    )
    num_shards = estimate_partition_count(
        docs, _SHARD_BYTES, _SHARDS_PER_PARTITION * shuffle_partitions(docs)
    )
    shard = pmod(xxhash64("digest", "salt"), lit(num_shards))
    # Salted texts go to dedicated shards with negative ids.
    sharded = salted.withColumn(
        "shard", when(col("salt").isNull(), shard).otherwise(-1 - shard)
    )
    return sharded.repartition("shard").sortWithinPartitions("shard", "turn", "deleted")


def _resolve_duplicate_groups(changes: DataFrame) -> DataFrame:
    members = materialize(changes.mapInArrow(_index_shards, _MEMBER_SCHEMA), "copies")
    partials = members.filter(col("content").isNotNull()).repartition("digest")
    merged = materialize(
        partials.mapInArrow(_merge_salted_groups, _MERGED_SCHEMA), "merged-copies"
    )
    return lookup(members, merged, "part", spread_by=["doc_id", "version"]).select(
        "doc_id",
        "version",
        coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        coalesce("whole_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("part_stays", lit(True))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def find_exact_duplicates(
    docs: DataFrame, *, deleted: str | None = None, order: str | None = None
) -> DataFrame:
    """Group the documents whose texts are identical after lower-casing A-Z.

    For every live row, returns ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept`` and the ``text_sha256`` of the normalized text.

    The input may be a change log. A row whose Boolean column ``deleted`` is true deletes one
    earlier row with the same id and text, and is ignored if there is none. Changes are applied in
    the order of the column ``order``; on ties, or if it is omitted, inserts come first.

    Null text is treated as empty, and texts are never truncated. Null ids sort lowest. Duplicate
    rows are all counted and returned, and exactly one row per group is marked ``kept``. Other
    columns are ignored, and empty input produces empty output.
    """
    is_deleted = col(deleted) if deleted else lit(False)
    changes = _shard_changes(docs, is_deleted, col(order) if order else lit(0))
    return _resolve_duplicate_groups(changes).drop("version")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    members = _resolve_duplicate_groups(_shard_changes(docs, lit(False), lit(0)))
    return select_unique_docs(docs, members.filter("kept"))
