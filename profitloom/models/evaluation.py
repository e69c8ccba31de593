"""Evaluation metrics for model predictions.

Rank statistics are approximated from fine-grained histograms, which need one pass and no sort.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from profitloom.models.regression import log_scaled

_BINS_PER_PROBABILITY = 2_000
_BINS_PER_LOG_UNIT = 10


class EvaluationMetrics(NamedTuple):
    """Model metrics. ``ranking`` is ROC AUC for probabilities and Spearman's rho for amounts."""

    rows: int
    ranking: float | None
    mean_predicted: float | None
    mean_actual: float | None


def _histogram(
    scored: DataFrame, predicted: Column, actual: Column, *bins: Column
) -> np.ndarray:
    """Return both bin indices, the row count, and predicted and actual sums per non-empty cell."""
    cells = scored.groupBy(*bins).agg(count("*"), F.sum(predicted), F.sum(actual))
    return np.array(cells.collect(), dtype=float).reshape(-1, 5).T


def _centered_ranks(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each cell's mean rank minus the overall mean rank."""
    _, bin_indices = np.unique(bins, return_inverse=True)
    bin_counts = np.bincount(bin_indices, weights=counts)
    return (bin_counts.cumsum() - (bin_counts + counts.sum()) / 2)[bin_indices]


def _build_metrics(
    ranking: float | None, counts: np.ndarray, *sums: np.ndarray
) -> EvaluationMetrics:
    row_count = int(counts.sum())
    return EvaluationMetrics(
        row_count,
        ranking,
        *(
            float(cell_sums.sum()) / row_count if row_count else None
            for cell_sums in sums
        ),
    )


def evaluate_probabilities(
    scored: DataFrame, probability_col: str, label_col: str
) -> EvaluationMetrics:
    """Evaluate predicted probabilities on rows whose label is 0 or 1."""
    predicted = col(probability_col)
    actual = col(label_col).cast("bigint")
    bin_expr = floor(predicted * _BINS_PER_PROBABILITY)
    labeled = scored.filter(actual.isin(0, 1))
    predicted_bins, labels, counts, *sums = _histogram(
        labeled, predicted, actual, bin_expr, actual
    )
    positives = counts * labels
    pair_count = positives.sum() * (counts - positives).sum()
    auc = (
        float(0.5 + positives @ _centered_ranks(predicted_bins, counts) / pair_count)
        if pair_count
        else None
    )
    return _build_metrics(auc, counts, *sums)


def evaluate_amounts(
    scored: DataFrame, prediction_col: str, label_col: str
) -> EvaluationMetrics:
    """Evaluate predicted amounts. Negative amounts are treated as 0 for ranking."""
    bins = (
        ceil(log_scaled(name) * _BINS_PER_LOG_UNIT)
        for name in (prediction_col, label_col)
    )
    predicted_bins, actual_bins, counts, *sums = _histogram(
        scored, col(prediction_col), col(label_col), *bins
    )
    predicted_ranks = _centered_ranks(predicted_bins, counts)
    actual_ranks = _centered_ranks(actual_bins, counts)
    scale = np.sqrt((counts @ predicted_ranks**2) * (counts @ actual_ranks**2))
    return _build_metrics(
        float(counts @ (predicted_ranks * actual_ranks) / scale) if scale else None,
        counts,
        *sums,
    )
