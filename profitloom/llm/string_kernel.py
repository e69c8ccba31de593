"""A gap-weighted subsequence kernel for words, and a support vector machine (SVM) that uses it.

Word similarity is based on shared subsequences, down-weighted by the number of skipped characters;
see Lodhi et al., "Text Classification using String Kernels" (2002). A sentence vector is the sum of
its word vectors. The SVM operates in the Nyström feature space of a set of landmark words
(Williams and Seeger, 2001). Its solution is a weighted sum of landmarks, which reduces to one weight
per subsequence, so the cost of scoring a word doesn't depend on the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from profitloom.llm.batches import lengths_to_offsets, run_starts

# Each subsequence is packed as a hash of _CODE_BITS bits followed by a gap length of _GAP_BITS bits.
_CODE_BITS = 22
_GAP_BITS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORDS_PER_BATCH = 1024


class SparseFeatures(NamedTuple):
    """Concatenated sparse unit vectors for a batch of words; ``words[i]`` has ``sizes[i]`` entries."""

    words: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` for each word."""
        return np.add.reduceat(entry_values, lengths_to_offsets(self.sizes)[:-1])


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of ``order`` characters with up to ``max_gap`` skips.

    Each skipped character multiplies the weight by ``decay``. Words are NumPy strings and are
    padded with a space at both ends before comparison.
    """

    order: int = 4
    decay: float = 0.7
    max_gap: int = 3

    def _tagged_codes(self, chars: np.ndarray) -> np.ndarray:
        tagged_codes = []
        for offsets in combinations(
            range(1, self.order + self.max_gap), self.order - 1
        ):
            num_starts = chars.shape[1] - offsets[-1]
            if num_starts > 0:
                code = chars[:, :num_starts] * _HASH_MULTIPLIER
                for offset in offsets:
                    code = (
                        code + chars[:, offset : offset + num_starts]
                    ) * _HASH_MULTIPLIER
                tagged_codes.append(
                    code >> (32 - _CODE_BITS) << _GAP_BITS
                    | offsets[-1] + 1 - self.order
                )
        return np.sort(np.hstack(tagged_codes), axis=1)

    def _features(self, word_indices: np.ndarray, chars: np.ndarray) -> SparseFeatures:
        tagged_codes = self._tagged_codes(chars)
        codes = tagged_codes >> _GAP_BITS
        is_first = np.ones(codes.shape, bool)
        is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            tagged_codes.ravel() % (1 << _GAP_BITS)
        ]
        values = np.bincount(np.cumsum(is_first.ravel()) - 1, weights)
        raw = SparseFeatures(
            word_indices, is_first.sum(axis=1), codes[is_first], values
        )
        return raw._replace(
            values=values * np.repeat(raw.total(values**2) ** -0.5, raw.sizes)
        )

    def features(
        self, words: np.ndarray, batch_size: int = _WORDS_PER_BATCH
    ) -> Iterator[SparseFeatures]:
        """Yield feature vectors in batches of equal-length words."""
        lengths = np.char.str_len(words)
        length_order = np.argsort(lengths, kind="stable")
        code_points = words.view(np.uint32).reshape(len(words), words.itemsize // 4)
        for length_group in np.split(
            length_order, run_starts(lengths[length_order])[1:]
        ):
            for start in range(0, len(length_group), batch_size):
                word_indices = length_group[start : start + batch_size]
                length = lengths[word_indices[0]]
                chars = np.full(
                    (len(word_indices), max(self.order, length + 2)),
                    ord(" "),
                    np.uint32,
                )
                chars[:, 1 : length + 1] = code_points[word_indices, :length]
                yield self._features(word_indices, chars)

    def fold(self, words: np.ndarray, word_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the word vectors as a dense array indexed by hash code."""
        feature_weights = np.zeros(1 << _CODE_BITS, np.float32)
        for batch in self.features(words):
            weighted_values = batch.values * np.repeat(
                word_weights[batch.words], batch.sizes
            )
            np.add.at(feature_weights, batch.codes, weighted_values.astype(np.float32))
        return feature_weights

    def apply(self, feature_weights: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Compute the inner product of each word vector with the weights returned by `fold`."""
        scores = np.zeros(len(words))
        for batch in self.features(words):
            scores[batch.words] = batch.total(
                feature_weights[batch.codes] * batch.values
            )
        return scores

    def matrix(self, words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix: 1 for equal words, 0 for no shared features."""
        landmark_batches = list(self.features(landmarks))
        codes = np.concatenate([batch.codes for batch in landmark_batches])
        code_order = np.argsort(codes)
        landmark_ids = np.concatenate(
            [np.repeat(batch.words, batch.sizes) for batch in landmark_batches]
        )[code_order]
        values = np.concatenate([batch.values for batch in landmark_batches])[
            code_order
        ]
        posting_offsets = np.zeros((1 << _CODE_BITS) + 1, np.int32)
        np.add.at(posting_offsets, codes + 1, 1)
        np.cumsum(posting_offsets, out=posting_offsets)

        kernel = np.zeros((len(words), len(landmarks)), np.float32)
        for batch in self.features(words, _WORDS_PER_BATCH // 8):
            starts = posting_offsets[batch.codes]
            counts = posting_offsets[batch.codes + 1] - posting_offsets[batch.codes]
            postings = np.repeat(
                starts - lengths_to_offsets(counts)[:-1], counts
            ) + np.arange(counts.sum())
            rows = np.repeat(np.arange(len(batch.words)), batch.total(counts))
            products = np.repeat(batch.values, counts) * values[postings]
            flat_indices = rows * len(landmarks) + landmark_ids[postings]
            num_cells = len(batch.words) * len(landmarks)
            kernel[batch.words] = np.bincount(
                flat_indices, products, num_cells
            ).reshape(len(batch.words), -1)
        return kernel

    def nystrom_map(self, landmarks: np.ndarray) -> np.ndarray:
        """Return the projection from landmark kernel values to feature vectors.

        Inner products of the projected vectors approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(landmarks, landmarks).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by minimizing the squared hinge loss with Newton's method in the primal."""
    signed_features = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    signed_features *= labels[:, None]

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / cost + np.sum(
            (1 - signed_features @ weights).clip(min=0) ** 2
        )

    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    for _ in range(50):
        support_vectors = signed_features[signed_features @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = (
            np.linalg.solve(hessian, support_vectors.sum(axis=0)).astype(
                signed_features.dtype
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-4):
            break
        weights = next_weights
    return weights[:-1], float(weights[-1])
