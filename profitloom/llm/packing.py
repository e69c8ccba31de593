"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Only the histogram of segment lengths is collected to the driver. The resulting packing plan has one
slot per segment, and each segment is assigned a slot by its rank among segments of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from profitloom.llm.batches import lengths_to_offsets, from_bytes_and_offsets
from profitloom.llm.corpus import select_keyed_text
from profitloom.llm.packing_plan import plan_sequences
from profitloom.llm.tokenization import BroadcastTokenizer
from profitloom.operators.sizing import shuffle_partitions
from profitloom.storage.workspace import materialize

_SEGMENT_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "stop_rank",
    "each",
    "first_sequence",
    "first_offset",
]
_SLICES_PER_PARTITION = 8


def tokenize_into_segments(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into segments of up to ``capacity`` tokens.

    Only a document's first segment may be shorter than ``capacity``. Each segment has ``doc_id``,
    ``piece`` (its index), ``start`` (its token offset in the document), ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers.

    A null or empty text produces one segment containing only ``end_id``. Null ids are preserved,
    and duplicate rows each produce their own segments. Other columns are ignored, and empty input
    gives empty output.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, ids, offsets in tokenizer.encode(batches):
            counts = -(-np.diff(offsets) // capacity)
            doc_index = np.repeat(np.arange(len(chunk)), counts)
            segment_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(counts)[doc_index]
            )
            boundaries = np.append(
                0,
                offsets[doc_index + 1]
                - (counts[doc_index] - 1 - segment_index) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": segment_index.astype(np.int32),
                    "start": boundaries[:-1] - offsets[doc_index],
                    "length": np.diff(boundaries),
                    "ids": from_bytes_and_offsets(
                        ids.view(np.uint8), boundaries * ids.itemsize
                    ).cast(pa.binary()),
                }
            )

    return (
        select_keyed_text(docs)
        .drop("version")
        .mapInArrow(split_into_segments, _SEGMENT_SCHEMA)
    )


def _slots(plan: Counter) -> pa.Table:
    """Build a table of the rank range and target position for each configuration entry."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in configuration:
            rank_range = (
                next_rank[length],
                next_rank[length] + num_sequences * per_sequence,
            )
            rows.append((length, *rank_range, per_sequence, sequence_id, offset))
            next_rank[length] += num_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _rank_within_length(
    segments: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Rank segments from 0 within each length, salting frequent lengths to avoid skew."""
    target_slices = _SLICES_PER_PARTITION * shuffle_partitions(segments)
    rows_per_slice = max(1, sum(histogram.values()) / target_slices)
    slices_per_length = [
        math.ceil(histogram.get(length, 1) / rows_per_slice)
        for length in range(capacity + 1)
    ]
    slice_id = pmod("draw", lit(np.array(slices_per_length))[col("length")])
    salted = segments.withColumn("slice", slice_id)

    slice_window = Window.partitionBy("length").orderBy("slice")
    slice_sizes = salted.groupBy("length", "slice").count()
    slice_offsets = slice_sizes.select(
        "length",
        "slice",
        (F.sum("count").over(slice_window) - col("count")).alias("before"),
    )
    # Break hash ties on the whole row so that ranks are deterministic across task retries.
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw", "row")
    )
    # Safe to broadcast: there are at most ``capacity + target_slices`` slices.
    ranked = salted.withColumn("within", rank_in_slice).join(
        broadcast(slice_offsets), ["length", "slice"]
    )
    return ranked.select(
        "row", "length", (col("before") + col("within") - 1).alias("rank")
    )


def pack_segments(segments: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each segment a ``sequence_id`` and ``offset``, using as few sequences as possible.

    A ``length`` outside 1 to ``capacity`` raises an error. Sequences are numbered from 0 and filled
    without gaps. Segments of equal length are assigned by row hash, so the result is independent of
    input order. Duplicate rows each get their own slot. Other columns, of any sortable type, pass
    through unless their name collides with an added column. Empty input gives empty output.
    """
    passthrough_columns = [
        name
        for name in segments.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    row = struct("*")
    length = coalesce(col("length").cast("int"), lit(0)).alias("length")
    hashed = segments.select(row.alias("row"), length, xxhash64(row).alias("draw"))
    materialized = materialize(hashed, "pieces")
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(materialized.groupBy(clamped_length).count().collect())
    # The plan's size is bounded by the capacity, regardless of the number of segments.
    plan = plan_sequences(histogram, capacity)
    slots = broadcast(segments.sparkSession.createDataFrame(_slots(plan)))

    relative_rank = col("rank") - col("first_rank")
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < stop_rank"
    )
    return (
        _rank_within_length(materialized, histogram, capacity)
        .join(slots, join_condition)
        .select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            (col("first_sequence") + floor(relative_rank / col("each"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + relative_rank % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and document offsets.

    Expects the output of `tokenize_into_segments` after packing with `pack_segments`.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
