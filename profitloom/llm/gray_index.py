"""A hierarchical index for Hamming-distance search over 64-bit codes.

Adjacent codes in Gray order differ in few bits, so short runs have many bits in common. Each node
stores the bits shared by all codes in its subtree, excluding those stored by its ancestors. A
search accumulates the distance as it descends and prunes a subtree once it exceeds the limit. See
Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries" (2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
# Maximum (query, node) pairs expanded at once. Bounds memory without affecting the result.
_MAX_FRONTIER_SIZE = 2**15


class _Level(NamedTuple):
    """A tree level. Each node covers ``width`` consecutive codes matching ``bits`` on ``mask``."""

    width: int
    bits: np.ndarray
    mask: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index over a non-empty array of unsigned codes, stored in Gray order in ``codes``."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes[np.argsort(gray_rank(codes))]
        self._levels: list[_Level] = []
        width = 1
        and_bits = self.codes
        or_bits = self.codes
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), _FAN_OUT)
            bits = and_bits
            shared_mask = ~(and_bits ^ or_bits)
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, _FAN_OUT)[: len(bits)]
            self._levels.insert(0, _Level(width, bits, shared_mask & parent_diff_mask))
            width *= _FAN_OUT
        self._levels.insert(0, _Level(width, and_bits, ~(and_bits ^ or_bits)))

    def search(
        self, queries: np.ndarray, limit: int, end_positions: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query position, code position) pairs within Hamming distance ``limit``.

        ``end_positions`` gives each query an exclusive upper bound on the code position, which
        halves the work of a self-join.
        """
        end_positions = (
            np.full(len(queries), len(self.codes))
            if end_positions is None
            else end_positions
        )
        active_queries = np.flatnonzero(end_positions)
        stack = [
            (
                0,
                active_queries,
                np.zeros_like(active_queries),
                np.zeros(len(active_queries), np.uint8),
            )
        ]
        while stack:
            depth, query, node, distance = stack.pop()
            level = self._levels[depth]
            distance = distance + np.bitwise_count(
                (queries[query] ^ level.bits[node]) & level.mask[node]
            )
            within_limit = np.flatnonzero(distance <= limit)
            query = query[within_limit]
            node = node[within_limit]
            distance = distance[within_limit]
            if level.width == 1:
                yield query, node
                continue
            children = node[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            in_range = np.flatnonzero(
                children * (level.width // _FAN_OUT) < end_positions[query, None]
            )
            for start in range(0, len(in_range), _MAX_FRONTIER_SIZE):
                child = in_range[start : start + _MAX_FRONTIER_SIZE]
                parent = child // _FAN_OUT
                stack.append(
                    (
                        depth + 1,
                        query[parent],
                        children.ravel()[child],
                        distance[parent],
                    )
                )
