"""Test the ML models for holdout accuracy, data leakage and valid output on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from starloom.analytics.sql import DATED_ORDERS
from starloom.learning import queries, recommendations
from starloom.learning.convergence import ConvergenceError
from starloom.learning.product_types import fit_type_model, predict_types
from starloom.model import D_PRODUCT, F_ORDER
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_fact,
    product,
    collect_sorted_rows,
    query_rows,
    write_tables,
)

DURATIONS_SQL = f"""
SELECT order_id, order_created_date,
       if(order_status = 'done' AND order_completion_date >= order_created_date,
          order_completion_date - order_created_date, NULL)::INT AS actual_days
FROM {DATED_ORDERS}
"""


@pytest.fixture
def altered(small, tmp_path):
    """Return a function that applies SQL to a copy of the small dataset's facts and products."""

    def apply(statement):
        connection = connect_duckdb(small)
        connection.execute("CREATE TABLE facts AS FROM f_order")
        connection.execute("CREATE TABLE items AS FROM d_product")
        connection.execute(statement)
        connection.execute(f"COPY facts TO '{tmp_path}/f_order.parquet'")
        connection.execute(f"COPY items TO '{tmp_path}/d_product.parquet'")
        return str(tmp_path)

    return apply


@pytest.mark.parametrize(
    "query, prediction, change",
    [
        (
            queries.predict_completion_days,
            ["order_id", "predicted_days"],
            "UPDATE facts SET order_status = 'done', order_completion_date = DATE '2030-01-01' "
            "WHERE order_created_date >= '2024-07-01'",
        ),
        (
            queries.predict_product_type,
            ["product_id", "predicted_type", "confidence"],
            "UPDATE items SET product_type = 'other' WHERE load_dttm > '2024-10-01'",
        ),
        (
            queries.predict_repeat_purchase,
            ["customer_id", "probability"],
            "DELETE FROM facts WHERE order_created_date >= '2024-08-01'",
        ),
        (
            queries.recommend_craftsmen,
            ["customer_id", "position", "craftsman_id", "score"],
            "DELETE FROM facts WHERE order_created_date >= '2024-07-01'",
        ),
        (
            queries.forecast_category_demand,
            ["product_type", "week_start", "forecast_orders"],
            "DELETE FROM facts WHERE order_created_date >= '2024-09-02'",
        ),
    ],
    ids=["completion", "type", "repeat", "recommend", "demand"],
)
def test_predictions_have_no_target_leakage(
    spark, small, altered, query, prediction, change
):
    expected = collect_sorted_rows(query(spark, small), *prediction)
    actual = collect_sorted_rows(query(spark, altered(change)), *prediction)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.predict_completion_days, 1),
        (queries.predict_product_type, 1),
        (queries.predict_repeat_purchase, 1),
        (queries.recommend_craftsmen, 0),
        (queries.customer_segments, 1),
        (queries.forecast_category_demand, 8),
    ],
)
def test_models_run_with_single_training_example(spark, tmp_path, query, rows):
    null_text_fields = {"product_name": None, "product_description": None}
    tables = {
        D_PRODUCT: [
            product(1, None, **null_text_fields),
            product(2, None, None, **null_text_fields),
        ],
        F_ORDER: [
            make_fact(1, 1, 1, "2024-01-01", "2024-01-01", "done"),
            make_fact(2, 1, 2, "2024-08-01"),
        ],
    }
    result = collect_sorted_rows(query(spark, write_tables(tmp_path, tables)))
    assert len(result) == rows
    assert all(
        math.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )


def test_predicts_valid_duration_for_every_holdout_order(spark, location):
    result_df = queries.predict_completion_days(spark, location)
    holdout_sql = f"""
    SELECT order_id, actual_days FROM ({DURATIONS_SQL}) WHERE order_created_date >= '2024-07-01'
    """
    assert_matches_sql(result_df, location, holdout_sql, generated=["predicted_days"])
    assert all(
        0 <= days < math.inf
        for (days,) in collect_sorted_rows(result_df, "predicted_days")
    )


def test_duration_mae_beats_median_baseline_by_ten_percent(spark, medium):
    ((median,),) = query_rows(
        medium,
        f"SELECT median(actual_days) FROM ({DURATIONS_SQL}) WHERE order_created_date < '2024-07-01'",
    )
    rows = collect_sorted_rows(queries.predict_completion_days(spark, medium).dropna())
    mae = mean(abs(actual - predicted) for _, actual, predicted in rows)
    assert mae <= 0.9 * mean(abs(actual - median) for _, actual, _ in rows)


def test_products_with_same_natural_key_get_same_known_type(spark, location):
    training_filter = "product_type IS NOT NULL AND load_dttm <= '2024-10-01'"
    result_df = queries.predict_product_type(spark, location)
    holdout_sql = (
        f"SELECT product_id, product_type FROM d_product WHERE NOT ({training_filter})"
    )
    assert_matches_sql(
        result_df, location, holdout_sql, generated=["predicted_type", "confidence"]
    )

    known_types = query_rows(
        location, f"SELECT DISTINCT product_type FROM d_product WHERE {training_filter}"
    )
    keys_sql = f"SELECT product_id, {', '.join(D_PRODUCT.natural_key)} FROM d_product"
    key_by_id = {row[0]: row[1:] for row in query_rows(location, keys_sql)}
    prediction_by_key = {}
    for product_id, _, predicted, confidence in collect_sorted_rows(result_df):
        assert (predicted,) in known_types and 0 <= confidence <= 1
        prediction = (predicted, confidence)
        assert (
            prediction_by_key.setdefault(key_by_id[product_id], prediction)
            == prediction
        )


def test_product_type_accuracy_meets_threshold(spark, medium):
    rows = collect_sorted_rows(queries.predict_product_type(spark, medium).dropna())
    assert (
        len(rows) >= 200
        and mean(actual == predicted for _, actual, predicted, _ in rows) >= 0.7
    )


def test_predicts_repeat_probability_for_every_existing_customer(spark, location):
    result_df = queries.predict_repeat_purchase(spark, location)
    outcomes_sql = """
    SELECT customer_id, count(*) FILTER (order_created_date < '2024-08-01') AS past_orders,
           bool_or(order_created_date BETWEEN '2024-08-01' AND '2024-10-29') AS ordered_again
    FROM f_order GROUP BY 1 HAVING past_orders > 0
    """
    assert_matches_sql(result_df, location, outcomes_sql, generated=["probability"])
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(result_df, "probability")
    )


def test_repeat_purchase_auc_meets_threshold(spark, medium):
    rows = collect_sorted_rows(
        queries.predict_repeat_purchase(spark, medium), "probability", "ordered_again"
    )
    probabilities, labels = (pd.Series(values) for values in zip(*rows))
    u_statistic = (
        probabilities.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    assert u_statistic / (labels.sum() * (~labels).sum()) >= 0.75


def get_purchase_history(location):
    """Return ``{customer: {craftsman: (order count, days since first order)}}`` as of the cutoff."""
    history = defaultdict(dict)
    purchases_sql = """
    SELECT customer_id, craftsman_id, count(*), DATE '2024-07-01' - min(order_created_date)
    FROM f_order WHERE order_created_date < '2024-07-01' GROUP BY 1, 2
    """
    for customer, craftsman, order_count, age_days in query_rows(
        location, purchases_sql
    ):
        history[customer][craftsman] = (order_count, age_days)
    return history


def test_recommendations_match_brute_force_scoring(spark, location):
    history = get_purchase_history(location)
    buyer_counts = Counter()
    trend = Counter()
    peer_counts = Counter()
    for purchases in history.values():
        for craftsman, (_, age_days) in purchases.items():
            buyer_counts[craftsman] += 1
            trend[craftsman] += math.exp(-age_days / recommendations.TREND_DAYS)
    top_craftsman = {
        customer: min(purchases, key=lambda k: (-purchases[k][0], buyer_counts[k], k))
        for customer, purchases in history.items()
    }
    peer_counts.update(
        (top_craftsman[customer], k)
        for customer, purchases in history.items()
        for k in purchases
    )

    def score(customer, k):
        peer_score = peer_counts[top_craftsman[customer], k] / (
            buyer_counts[k] + recommendations.PRIOR_CUSTOMERS
        )
        return trend[k] * (
            recommendations.PRIOR_PURCHASES / buyer_counts.total() + peer_score
        )

    recommended = defaultdict(list)
    for customer, position, k, actual_score in collect_sorted_rows(
        queries.recommend_craftsmen(spark, location)
    ):
        assert k not in history[customer] and k not in recommended[customer]
        recommended[customer].append(k)
        assert position == len(recommended[customer]) and actual_score == pytest.approx(
            score(customer, k)
        )
    for customer, purchases in history.items():
        top_scores = sorted(
            (score(customer, k) for k in buyer_counts if k not in purchases),
            reverse=True,
        )[:5]
        assert [score(customer, k) for k in recommended[customer]] == pytest.approx(
            top_scores
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium):
    history = get_purchase_history(medium)
    holdout_sql = "SELECT customer_id, craftsman_id FROM f_order WHERE order_created_date >= '2024-07-01'"
    holdout_purchases = set(query_rows(medium, holdout_sql))
    buyer_counts = Counter(
        craftsman for purchases in history.values() for craftsman in purchases
    )
    popular = sorted(
        buyer_counts, key=lambda craftsman: (-buyer_counts[craftsman], craftsman)
    )
    baseline = {
        (customer, craftsman)
        for customer, purchases in history.items()
        for craftsman in [k for k in popular if k not in purchases][:5]
    }
    recommended = collect_sorted_rows(
        queries.recommend_craftsmen(spark, medium), "customer_id", "craftsman_id"
    )
    assert len(holdout_purchases.intersection(recommended)) > len(
        holdout_purchases & baseline
    )


def test_customers_with_identical_features_share_segment(spark, location):
    result_df = queries.customer_segments(spark, location)
    rfm_sql = f"""
    SELECT customer_id,
           (max(max(order_created_date)) OVER () - max(order_created_date))::INT AS recency_days,
           count(*) AS count_order, sum(money)::DECIMAL(25, 2) AS customer_money
    FROM {DATED_ORDERS} GROUP BY 1
    """
    assert_matches_sql(result_df, location, rfm_sql, generated=["segment"])
    segment_by_features = {}
    for _, *features, segment in collect_sorted_rows(result_df):
        assert (
            segment_by_features.setdefault(tuple(features), segment) == segment
            and 0 <= segment < 6
        )


def test_segments_are_compact_and_converged(spark, medium):
    rows = np.array(
        collect_sorted_rows(queries.customer_segments(spark, medium)), dtype=float
    )
    points, segments = np.log1p(np.maximum(rows[:, 1:4], 0)), rows[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_forecasts_eight_weeks_for_every_known_product_type(spark, location):
    result_df = queries.forecast_category_demand(spark, location)
    weekly_orders_sql = f"""
    SELECT w.product_type, week_start, count(order_id) AS actual_orders
    FROM (
        SELECT product_type, DATE '2024-09-02' + 7 * unnest(range(8))::INT AS week_start
        FROM {DATED_ORDERS} WHERE order_created_date < '2024-09-02' AND product_type IS NOT NULL
        GROUP BY 1
    ) w
    LEFT JOIN {DATED_ORDERS} o
      ON o.product_type = w.product_type AND order_created_date - week_start BETWEEN 0 AND 6
    GROUP BY 1, 2
    """
    assert_matches_sql(
        result_df, location, weekly_orders_sql, generated=["forecast_orders"]
    )
    assert all(
        0 <= orders < math.inf
        for (orders,) in collect_sorted_rows(result_df, "forecast_orders")
    )


def test_forecasts_beat_historical_mean_baseline(spark, medium):
    history_clause = f"FROM {DATED_ORDERS} WHERE order_created_date < '2024-09-02'"
    totals = dict(
        query_rows(medium, f"SELECT product_type, count(*) {history_clause} GROUP BY 1")
    )
    ((first_day,),) = query_rows(
        medium, f"SELECT min(order_created_date) {history_clause}"
    )
    num_weeks = (date(2024, 9, 2) - first_day).days / 7
    rows = collect_sorted_rows(queries.forecast_category_demand(spark, medium))
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < sum(
        abs(actual - totals[product_type] / num_weeks)
        for product_type, _, actual, _ in rows
    )


def test_large_vocabulary_is_not_truncated(spark):
    # Synthetic catalogue in which each of 100,000 terms fully determines the product type.
    products_df = spark.range(200_000).selectExpr(
        "id AS product_id",
        "translate(string(id % 100000), '0123456789', 'abcdefghij') AS product_name",
        "'made by hand' AS product_description",
        "10 AS product_price",
        "string(id % 4) AS product_type",
    )
    model = fit_type_model(products_df.where("product_id < 100000"))
    predictions_df = predict_types(model, products_df.where("product_id >= 100000"))
    assert predictions_df.where("predicted_type = product_type").count() == 100_000


@pytest.mark.parametrize(
    "query", [queries.customer_segments, queries.predict_repeat_purchase]
)
def test_fit_raises_if_not_converged_within_max_iterations(spark, small, query):
    with pytest.raises(ConvergenceError, match="within 2 iterations"):
        query(spark, small, max_iterations=2)
