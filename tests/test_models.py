"""Tests for model accuracy on holdout data, data leakage and insufficient training data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from profitloom.master.ledger import valid_lines
from profitloom.models import queries, recommendations
from profitloom.models.evaluation import evaluate_amounts, evaluate_probabilities
from profitloom.sources import Sources
from profitloom.specs import expand_statement
from tests.support import tables
from tests.support.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
)


def run_query(sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_statement(sql)).fetchall()


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(scores, labels):
    positives = labels == 1
    return (scores.rank()[positives].mean() - (positives.sum() + 1) / 2) / (
        ~positives
    ).sum()


def build_outcomes_sql(outcome_expr, cutoff, horizon_days):
    return expand_statement(f"""
        SELECT customer_id, {outcome_expr}
        FROM (SELECT *, order_date >= '{cutoff}' AND order_date < DATE '{cutoff}' + {horizon_days} AS ahead
              FROM $buyer_lines)
        GROUP BY customer_id HAVING min(order_date) < '{cutoff}'""")


def test_return_risk_model_is_accurate(spark, sample_dir):
    scored_df = queries.return_risk_model(spark, sample_dir)
    holdout_sql = "SELECT row_id, return_flag FROM $clean_transactions WHERE order_date >= '2025-09-01'"
    assert_matches_sql(
        scored_df.drop("return_probability"), expand_statement(holdout_sql), sample_dir
    )
    labeled = to_pandas(scored_df).dropna(subset="return_flag")
    auc = roc_auc(labeled.return_probability, labeled.return_flag)
    assert auc >= 0.66
    assert labeled.return_probability.mean() == pytest.approx(
        labeled.return_flag.mean(), abs=0.03
    )
    metrics = evaluate_probabilities(scored_df, "return_probability", "return_flag")
    assert (metrics.rows, metrics.ranking) == (
        len(labeled),
        pytest.approx(auc, abs=0.001),
    )


def test_repeat_purchase_model_is_accurate(spark, sample_dir):
    scored_df = queries.repeat_purchase_model(spark, sample_dir)
    outcomes_sql = build_outcomes_sql(
        "bool_or(ahead) AS bought_again", "2025-10-01", 90
    )
    assert_matches_sql(scored_df.drop("repeat_probability"), outcomes_sql, sample_dir)
    customers = to_pandas(scored_df)
    assert roc_auc(customers.repeat_probability, customers.bought_again) >= 0.80
    assert customers.repeat_probability.mean() == pytest.approx(
        customers.bought_again.mean(), abs=0.08
    )


def test_customer_value_model_is_accurate(spark, sample_dir):
    scored_df = queries.customer_value_model(spark, sample_dir)
    revenue_expr = "coalesce(sum(line_revenue) FILTER (ahead), 0) AS actual_revenue"
    outcomes_sql = build_outcomes_sql(revenue_expr, "2025-07-01", 180)
    assert_matches_sql(scored_df.drop("predicted_revenue"), outcomes_sql, sample_dir)
    customers = to_pandas(scored_df)
    correlation = customers.predicted_revenue.rank().corr(
        customers.actual_revenue.rank()
    )
    assert correlation >= 0.45
    assert customers.predicted_revenue.sum() == pytest.approx(
        customers.actual_revenue.sum(), rel=0.4
    )
    metrics = evaluate_amounts(scored_df, "predicted_revenue", "actual_revenue")
    assert metrics.ranking == pytest.approx(correlation, abs=0.01)


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome", "change"),
    [
        (queries.return_risk_model, "2025-09", "return_flag", {"return_flag": 1}),
        (
            queries.repeat_purchase_model,
            "2025-10",
            "bought_again",
            {"customer_id": "CUST-0002"},
        ),
        (queries.customer_value_model, "2025-07", "actual_revenue", {"quantity": 99}),
        (
            queries.next_product_recommendations,
            "2025-10",
            "",
            {"product_id": "SKU-00040"},
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, cutoff, outcome, change
):
    rows_by_table = tables.read_tables(small_dir)
    for line in rows_by_table["order_ledger"]:
        if (line["order_date"] or "").strip() >= cutoff:
            line.update(change)
    modified_df = job(spark, tables.write_tables(tmp_path, **rows_by_table))
    assert_rows_equal(
        modified_df.drop(outcome), job(spark, small_dir).drop(outcome).collect()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("cutoff", [date(2023, 11, 3), date(2024, 5, 10)])
@pytest.mark.parametrize(
    ("job", "highest"),
    [
        (queries.return_risk_model, 1),
        (queries.repeat_purchase_model, 1),
        (queries.customer_value_model, 1e9),
    ],
)
def test_scores_stay_in_range_with_dirty_or_sparse_history(
    spark, odd_dir, job, highest, cutoff
):
    scores = [row[-1] for row in job(spark, odd_dir, cutoff).collect()]
    assert scores and all(0 <= score <= highest for score in scores)


@pytest.mark.parametrize(
    "job",
    [
        queries.return_risk_model,
        queries.customer_value_model,
        queries.customer_segments,
    ],
)
def test_models_handle_infinite_price(spark, small_dir, tmp_path, job):
    rows_by_table = tables.read_tables(small_dir)
    rows_by_table["order_ledger"].append(tables.make_order_line(selling_price=np.inf))
    scores = [
        row[-1]
        for row in job(spark, tables.write_tables(tmp_path, **rows_by_table)).collect()
    ]
    assert np.isfinite(scores).all() and len(set(scores)) > 1


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments_df = queries.customer_segments(spark, data_dir)
    rfm_sql = """
        SELECT customer_id,
               date_sub('day', last_order_date, (SELECT max(order_date) FROM $clean_transactions))
                   AS days_idle,
               order_count, revenue
        FROM $customer_purchase_behavior"""
    assert_matches_sql(segments_df.drop("segment"), expand_statement(rfm_sql), data_dir)

    customers = to_pandas(segments_df)
    log_features = np.log1p(
        customers[["days_idle", "order_count", "revenue"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.31 * (scaled_features**2).sum().sum()
    )


@pytest.mark.parametrize(
    ("quantities", "segments"),
    [([1], [0]), ([1] * 7, [0] * 7), ([1, 1, 50, 9], [0, 0, 2, 1])],
)
def test_segment_count_is_limited_by_distinct_feature_vectors(
    spark, tmp_path, quantities, segments
):
    ledger = [
        tables.make_order_line(f"CUST-{n}", quantity=quantity)
        for n, quantity in enumerate(quantities)
    ]
    segments_df = queries.customer_segments(
        spark, tables.write_tables(tmp_path, order_ledger=ledger)
    )
    assert [row.segment for row in sorted(segments_df.collect())] == segments


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("page_size", [4, 1_024])
def test_recommendations_match_brute_force_scoring(spark, odd_dir, page_size):
    history = run_query(
        """SELECT DISTINCT customer_id, product_id, lower(trim(c.category, $WHITE_SPACE))
           FROM $buyer_lines JOIN sku_catalog c USING (product_id)
           WHERE order_date < '2024-03-01'""",
        odd_dir,
    )
    popularity = Counter((product, category) for _, product, category in history)
    category_sales = Counter(category for *_, category in history)
    products_by_customer = defaultdict(dict)
    for customer, product, category in history:
        products_by_customer[customer][product] = category
    expected = []
    for customer, products in products_by_customer.items():
        affinity = Counter(products.values())
        scores = sorted(
            (
                -buyer_count
                * (affinity[category] / category_sales[category] + 5 / len(history)),
                product,
            )
            for (product, category), buyer_count in popularity.items()
            if product not in products
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(scores[:10], 1)
        ]

    sources = Sources(spark, odd_dir)
    purchases_df = recommendations.first_purchases(
        valid_lines(sources.ledger), date(2024, 3, 1)
    )
    recommendation_lists = recommendations.build_recommendation_lists(
        purchases_df, sources.catalog, 10, page_size
    )
    assert_rows_equal(
        recommendations.ranked_recommendations(recommendation_lists), expected
    )


def test_recommendations_outperform_best_seller_baseline(spark, sample_dir, caplog):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, product, is_history in run_query(
        """SELECT customer_id, product_id, min(order_date) < '2025-10-01'
           FROM $buyer_lines SEMI JOIN sku_catalog USING (product_id) GROUP BY ALL""",
        sample_dir,
    ):
        (history if is_history else holdout)[customer].add(product)
    with caplog.at_level("INFO", "profitloom"):
        for row in queries.next_product_recommendations(spark, sample_dir).collect():
            recommended[row.customer_id].add(row.product_id)

    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    eval_buyers = history.keys() & holdout.keys()
    baseline = {
        buyer: [item for item in best_sellers if item not in history[buyer]]
        for buyer in history
    }
    assert all(
        len(recommended[buyer]) == min(10, len(baseline[buyer])) for buyer in history
    )
    hits = sum(
        not holdout[buyer].isdisjoint(recommended[buyer]) for buyer in eval_buyers
    )
    baseline_hits = sum(
        not holdout[buyer].isdisjoint(baseline[buyer][:10]) for buyer in eval_buyers
    )
    assert hits > baseline_hits
    assert f"'recommended_hit_rate': {hits / len(eval_buyers)}" in caplog.text
    assert f"'best_sellers_hit_rate': {baseline_hits / len(eval_buyers)}" in caplog.text
