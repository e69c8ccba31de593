"""Jobs that train a model, generate predictions and log evaluation metrics on holdout data.

The default cutoffs hold out the end of 2025 as a backtest. To forecast, pass today's date.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from profitloom.master.ledger import valid_lines
from profitloom.models import outlook, recommendations, returns, segments
from profitloom.models.evaluation import evaluate_amounts, evaluate_probabilities
from profitloom.products.catalog import product_dimension
from profitloom.sources import Sources

log = logging.getLogger(__name__)


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 9, 1)
) -> DataFrame:
    """Predict the return probability of each order line on or after the cutoff."""
    sources = Sources(spark, data_dir)
    products = product_dimension(sources.catalog)
    scored = returns.predict_return_probabilities(
        sources.ledger, sources.profiles, products, cutoff
    )
    log.info(
        "Return risk: %s",
        evaluate_probabilities(scored, "return_probability", "return_flag"),
    )
    return scored


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase in the 90 days from the cutoff."""
    sources = Sources(spark, data_dir)
    scored = outlook.predict_repeat_probabilities(
        valid_lines(sources.ledger), sources.profiles, cutoff, 90
    )
    log.info(
        "Repeats: %s",
        evaluate_probabilities(scored, "repeat_probability", "bought_again"),
    )
    return scored


def customer_value_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Forecast each buyer's revenue in the 180 days from the cutoff."""
    sources = Sources(spark, data_dir)
    scored = outlook.forecast_revenue(
        valid_lines(sources.ledger), sources.profiles, cutoff, 180
    )
    log.info(
        "Customer value: %s",
        evaluate_amounts(scored, "predicted_revenue", "actual_revenue"),
    )
    return scored


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all buyers into five segments by recency, frequency and monetary value (RFM)."""
    segmented = segments.segment_buyers(valid_lines(Sources(spark, data_dir).ledger))
    for segment in sorted(segments.describe_segments(segmented).collect()):
        log.info("Customer segment: %s", segment.asDict())
    return segmented


def next_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 10, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend each buyer's top ``count`` unpurchased products, ranked by score."""
    sources = Sources(spark, data_dir)
    purchases = recommendations.first_purchases(valid_lines(sources.ledger), cutoff)
    recommendation_lists = recommendations.build_recommendation_lists(
        purchases, sources.catalog, count
    )
    hit_rates = recommendations.hit_rates(
        purchases, sources.catalog, recommendation_lists
    ).first()
    log.info("Recommendations: %s", hit_rates.asDict())
    return recommendations.ranked_recommendations(recommendation_lists)
