"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Assumed per-row overhead, so that rows with empty text still count toward the batch size.
_ROW_BYTES = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows, in order, into batches of about ``target_bytes`` of a text column."""
    pending, pending_bytes = [], 0
    for batch in batches:
        ends = pending_bytes + np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while (last := np.searchsorted(ends, target_bytes)) < len(batch):
            yield pa.concat_batches([*pending, batch[start : last + 1]])
            pending = []
            pending_bytes = 0
            start = last + 1
            ends = ends - ends[last]
        if start < len(batch):
            pending.append(batch[start:])
            pending_bytes = ends[-1]
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same integer key.

    The caller must bound the group size.
    """
    pending, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = run_starts(keys).tolist()
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            current_key = keys[start]
            pending.append(batch[start:stop])
    if pending:
        yield pa.concat_batches(pending)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each item's start, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *arrays]).astype(dtype, copy=False)
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array without copying the bytes. Inverse of `to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
