"""Per-partition reduction of edges to a spanning forest, preserving connected components.

This module is pickled by value, so executors don't need the library installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LINKS_IN_MEMORY = 1_000_000


def merge_links(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its tree's smallest node."""
    while (disconnected := roots[src] != roots[dst]).any():
        src = roots[src[disconnected]]
        dst = roots[dst[disconnected]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _reduce_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one edge from each node to the smallest node in its component."""
    endpoints = pa.concat_arrays(
        [batch[col_index] for col_index in (0, 1) for batch in batches]
    )
    nodes = endpoints.unique().sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    roots = merge_links(np.arange(len(nodes)), src, dst)
    return pa.record_batch([nodes, nodes.take(roots)], names=batches[0].schema.names)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_LINKS_IN_MEMORY:
            buffer = [_reduce_to_stars(buffer)]
            if len(buffer[0]) >= MAX_LINKS_IN_MEMORY / 2:
                yield buffer.pop()
    if buffer:
        yield _reduce_to_stars(buffer)


def spanning_links(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Reduce each partition to about one edge per node, preserving connected components."""
    endpoints = edges.select(src_col, dst_col).dropna()
    return endpoints.mapInArrow(_contract, endpoints.schema)
