"""K-means segmentation of buyers by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expm1,
    lit,
    stddev_pop,
    struct,
)

from profitloom.customers.behavior import (
    aggregate_customer_totals,
    with_days_since_last_order,
)
from profitloom.functions.numbers import or_zero, safe_divide
from profitloom.master.ledger import normalize_ids
from profitloom.models.regression import log_scaled
from profitloom.operators.concurrency import run_concurrently
from profitloom.operators.joins import with_scalars
from profitloom.storage.workspace import materialize

RFM_COLUMNS = ("days_idle", "order_count", "revenue")


def _buyer_features(lines: DataFrame) -> DataFrame:
    """Return each buyer's `RFM_COLUMNS`, with the z-scores of their log values in ``point``."""
    totals = materialize(aggregate_customer_totals(normalize_ids(lines)), "buyers")
    buyers = with_days_since_last_order(totals)
    feature_stats = buyers.agg(
        *(avg(log_scaled(name)).alias(f"{name}_mean") for name in RFM_COLUMNS),
        *(stddev_pop(log_scaled(name)).alias(f"{name}_spread") for name in RFM_COLUMNS),
    )
    z_scores = (
        or_zero(safe_divide(log_scaled(name) - col(f"{name}_mean"), f"{name}_spread"))
        for name in RFM_COLUMNS
    )
    point = array(*z_scores).alias("point")
    return with_scalars(buyers, feature_stats).select(
        "customer_id", *RFM_COLUMNS, point
    )


def _fit_best_centers(
    points: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    """Fit k-means with several seeds, and return the centers of the lowest-cost model.

    A single initialization can waste a center on an outlier.
    """
    vectors = points.select(array_to_vector(col("point")).alias("features")).persist()
    # The default solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row")
        for seed in range(num_runs)
    ]
    try:
        models = run_concurrently(
            points.sparkSession,
            [partial(estimator.fit, vectors) for estimator in estimators],
        )
    finally:
        vectors.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]


def _nearest_center(centers: list[list[float]]) -> Column:
    def squared_distance(center: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(center)
        )

    distances = (
        struct(squared_distance(center).alias("distance"), lit(index).alias("number"))
        for index, center in enumerate(centers)
    )
    return array_min(array(*distances))["number"]


def segment_buyers(
    lines: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each buyer's `RFM_COLUMNS` and ``segment``, numbered by ascending centroid revenue."""
    points = materialize(_buyer_features(lines), "buyer-points")
    segment = lit(0)
    if not points.isEmpty():
        centers = _fit_best_centers(points, num_clusters, num_runs)
        segment = _nearest_center(
            sorted(centers, key=lambda center: center[RFM_COLUMNS.index("revenue")])
        )
    return points.withColumn("segment", segment).drop("point")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's buyer count and center in original units (days, orders, revenue)."""
    centers = (expm1(avg(log_scaled(name))).alias(name) for name in RFM_COLUMNS)
    return segmented.groupBy("segment").agg(count("*").alias("buyers"), *centers)
