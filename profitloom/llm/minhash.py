"""MinHash keys for paragraphs and sliding word windows, and exact Jaccard similarity.

Each line is treated as a paragraph. Words are split on ASCII whitespace, and A-Z are lowercased.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain

import numpy as np
import xxhash

from profitloom.llm.batches import lengths_to_offsets

_SHINGLES_PER_BATCH = 4096


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective LSH (bands, rows) that achieve ``recall`` at ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - similarity**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at {similarity}"
    )


def _generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    multipliers = [
        xxhash.xxh64_intdigest(str(i).encode(), seed) | 1 for i in range(count)
    ]
    return np.array(multipliers, np.uint64)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class Paragraph:
    """A paragraph's words and LSH band keys. ``start`` is its word offset in the text."""

    start: int
    words: list[bytes]
    bands: np.ndarray


@dataclass(frozen=True)
class Sketch:
    """A text's word hashes, its long paragraphs, and the MinHash of each sliding window."""

    hashes: np.ndarray
    paragraphs: list[Paragraph]
    window_keys: np.ndarray

    def keys(self) -> np.ndarray:
        """Return all window and band keys on which this text can collide with another."""
        bands = (paragraph.bands for paragraph in self.paragraphs)
        return np.concatenate([np.unique(self.window_keys), *bands])


@dataclass(frozen=True)
class MinHashMatcher:
    """Matching criteria for duplicate text.

    Paragraphs of at least ``min_words`` words match if the Jaccard similarity of their shingles
    is at least ``similarity``. Bands are tuned so that a pair at this threshold is found with
    probability ``recall``; recall is higher for more similar pairs. Windows of ``min_words``
    consecutive words match if they are identical.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.similarity <= 1):
            raise ValueError(
                f"Shingles must fit a paragraph, and similarity be a share: {self}"
            )
        tune_bands(self.similarity, self.recall, self.max_hashes)

    @cached_property
    def _word_weights(self) -> np.ndarray:
        return _generate_odd_multipliers(self.min_words, seed=1)

    @cached_property
    def _band_weights(self) -> np.ndarray:
        bands, rows = tune_bands(self.similarity, self.recall, self.max_hashes)
        return _generate_odd_multipliers(bands * rows, seed=2).reshape(bands, rows)

    @cached_property
    def _permutations(self) -> np.ndarray:
        return _generate_odd_multipliers(self._band_weights.size, seed=3).astype(
            np.uint32
        )[:, None]

    def run_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of each n-gram of ``width`` words."""
        if len(hashes) < width:
            return hashes[:0]
        return np.correlate(hashes, self._word_weights[:width])

    def _bands(self, hashes: np.ndarray) -> np.ndarray:
        shingles = (
            self.run_hashes(hashes, self.shingle_words) >> np.uint64(32)
        ).astype(np.uint32)
        minima = [
            (self._permutations * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                axis=1
            )
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
        ]
        signature = minima[0] if len(minima) == 1 else np.min(minima, axis=0)
        return (signature.reshape(self._band_weights.shape) * self._band_weights).sum(
            axis=1
        )

    def sketch(self, text: bytes) -> Sketch:
        """Compute the word hashes, paragraph band keys and window keys of a text."""
        lines = [line.split() for line in text.lower().split(b"\n")]
        hashes = hash_words(list(chain.from_iterable(lines)))
        paragraphs = [
            Paragraph(start, words, self._bands(hashes[start : start + len(words)]))
            for start, words in zip(
                lengths_to_offsets(list(map(len, lines))).tolist(), lines
            )
            if len(words) >= self.min_words
        ]
        # Long shingles rarely match by chance, and adjacent windows tend to share their minimum.
        width = math.ceil(0.4 * self.min_words)
        window_keys = _sliding_minimum(
            self.run_hashes(hashes, width), self.min_words - width + 1
        )
        return Sketch(hashes, paragraphs, window_keys)

    def similar(
        self, paragraphs: list[bytes], rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking paragraph pairs that meet the Jaccard threshold.

        ``rows`` and ``columns`` are indices into ``paragraphs``.
        """
        shingle_sets = [
            self.run_hashes(hash_words(text.split()), self.shingle_words)
            for text in paragraphs
        ]
        shingle_sets = [np.unique(shingles) for shingles in shingle_sets]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        paragraph_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
        intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, len(vocabulary), _SHINGLES_PER_BATCH):
            batch_size = min(_SHINGLES_PER_BATCH, len(vocabulary) - start)
            in_batch = (shingle_ids >= start) & (shingle_ids < start + batch_size)
            incidence = np.zeros((len(shingle_sets), batch_size), np.float32)
            incidence[paragraph_ids[in_batch], shingle_ids[in_batch] - start] = 1
            intersection_sizes += (incidence[rows] @ incidence[columns].T).astype(
                np.int64
            )
        threshold = Fraction(self.similarity).limit_denominator()
        union_sizes = sizes[rows, None] + sizes[columns] - intersection_sizes
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
