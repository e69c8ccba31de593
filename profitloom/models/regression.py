"""Generalized linear models fitted with MLlib and scored as native column expressions."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from profitloom.functions import ColumnOrName
from profitloom.functions.numbers import finite_or_null, or_zero, total
from profitloom.operators.joins import lookup, with_scalars
from profitloom.operators.sizing import materialize_for_size_stats

# L2 penalty large enough to stabilize collinear features, but small enough to add negligible bias.
_RIDGE = 1e-3
# Pseudocount that smooths each category's event rate toward the global rate.
_PRIOR_EVENTS = 5


def log_scaled(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)``, treating missing, infinite and negative values as 0."""
    return log1p(greatest(finite_or_null(value), lit(0.0)))


def with_target_encoding(
    df: DataFrame, history: DataFrame, feature_col: str, target: Column, id_col: str
) -> DataFrame:
    """Add ``<feature_col>_effect``, the log ratio of a category's target rate to the global rate.

    Rates are computed from ``history``. ``target`` is 0 or 1, or null for rows excluded from
    training. All categories are encoded, with rare ones smoothed toward 0. Training rows are
    encoded out-of-fold, using two folds, to prevent target leakage.
    """
    fold = pmod(xxhash64(id_col), lit(2))
    aggregations = {}
    for fold_id in (0, 1):
        aggregations[f"_events{fold_id}"] = total(when(fold == fold_id, target))
        aggregations[f"_trials{fold_id}"] = count(when(fold == fold_id, target))
    category_stats = history.groupBy(feature_col).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    joined = lookup(
        df,
        materialize_for_size_stats(category_stats, "levels"),
        feature_col,
        spread_by=[id_col],
        probe=history,
    )

    def sum_out_of_fold(stat: str) -> Column:
        fold_counts = (
            when(target.isNull() | (fold != n), col(f"_{stat}{n}")) for n in (0, 1)
        )
        return sum(map(or_zero, fold_counts))

    expected_events = sum_out_of_fold("trials") * or_zero("_usual")
    effect = log(
        (sum_out_of_fold("events") + _PRIOR_EVENTS) / (expected_events + _PRIOR_EVENTS)
    )
    global_rate = history.agg(avg(target).alias("_usual"))
    return with_scalars(joined, global_rate).select(
        *df.columns, effect.alias(f"{feature_col}_effect")
    )


def fit_glm(
    training_df: DataFrame,
    target: Column,
    features: Sequence[Column],
    family: Literal["binomial", "poisson"],
) -> Column:
    """Fit a GLM on all training rows, and return its prediction as a column expression.

    Features must not be null. Constant features are dropped. If the target or all features are
    constant, the prediction is the target mean, or 0 for an empty training set.
    """
    feature_exprs = {
        f"x{index}": feature.cast("double") for index, feature in enumerate(features)
    }
    dataset = training_df.select(
        target.cast("double").alias("label"),
        *(value.alias(name) for name, value in feature_exprs.items()),
    ).persist()
    try:
        variation_checks = (
            f"min({name}) < max({name}) AS {name}" for name in dataset.columns
        )
        summary = dataset.selectExpr("avg(label) AS mean", *variation_checks).first()
        varying_features = [name for name in feature_exprs if summary[name]]
        if not (summary["label"] and varying_features):
            return lit(summary["mean"] or 0.0)
        vectors = VectorAssembler(
            inputCols=varying_features, outputCol="features"
        ).transform(dataset)
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE, tol=1e-4
        ).fit(vectors)
    finally:
        dataset.unpersist()

    terms = (
        float(weight) * feature_exprs[name]
        for name, weight in zip(varying_features, model.coefficients)
    )
    linear_predictor = sum(terms, lit(model.intercept))
    return (
        1 / (1 + exp(-linear_predictor))
        if family == "binomial"
        else exp(linear_predictor)
    )
