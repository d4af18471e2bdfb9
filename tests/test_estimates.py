"""Validate sketch estimates and the logistic regression model against exact calculations."""

from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from orderlens.operators import repeat_causes, repeats, sketches
from orderlens.queries import complaints, funnel, retention
from orderlens.queries.retention_sql import OBSERVED_ORDERS, build_order_cohorts_sql
from orderlens.queries.sentiment_sql import COMPLAINTS
from orderlens.queries.warehouse_sql import ORDERS
from orderlens.schemas import COMMENT_COL, PERSON_KEY, PURCHASED
from tests.support import (
    create_order_fact_df,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_rows,
    tokenize,
)


@pytest.fixture(params=["sample", "awkward"])
def data(request, awkward_dir):
    return get_sample_data_dir("sf0.1") if request.param == "sample" else awkward_dir


def assert_last_column_is_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.04, abs=1
    )


def test_approx_cohort_retention_is_within_tolerance(spark, data):
    exact_sql = f"""
        SELECT cohort_month, month_number, count(*), count(DISTINCT person)
        FROM {build_order_cohorts_sql("person")} WHERE bought IS NOT NULL GROUP BY ALL
    """
    actual = to_sorted_rows(retention.approx_cohort_retention(spark, data))
    assert_last_column_is_close(actual, to_sorted_rows(run_duckdb_sql(data, exact_sql)))


def test_approx_active_customers_is_within_tolerance(spark, data):
    exact_sql = f"""
        WITH placed AS (SELECT person, bought::DATE AS b FROM {ORDERS} WHERE person IS NOT NULL),
        days AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 DAY))::DATE d FROM placed)
        SELECT d, count(b), count(DISTINCT person)
        FROM days LEFT JOIN placed ON b BETWEEN d - 89 AND d GROUP BY d
    """
    actual = to_sorted_rows(retention.approx_active_customers(spark, data))
    assert_last_column_is_close(actual, to_sorted_rows(run_duckdb_sql(data, exact_sql)))


def test_empty_window_has_zero_buyers(spark):
    orders = [
        {PERSON_KEY: "", PURCHASED: datetime(1969, 12, day)} for day in (25, 26, 31)
    ]
    daily_counts = to_sorted_rows(
        sketches.rolling_active_buyers(
            create_order_fact_df(spark, orders), PERSON_KEY, window_days=2
        )
    )
    assert [row[1:] for row in daily_counts] == [
        (1, 1),
        (2, 1),
        (1, 1),
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 1),
    ]


def test_delivery_percentiles_are_within_rank_error(spark, data):
    durations_sql = f"""
        SELECT review_score, list(date_diff('second', bought, arrived))
        FROM {ORDERS} WHERE arrived >= bought GROUP BY ALL
    """
    durations_by_score = dict(to_sorted_rows(run_duckdb_sql(data, durations_sql)))
    for score, n_orders, *estimates in funnel.approx_delivery_percentiles(
        spark, data
    ).collect():
        seconds = np.array(durations_by_score.pop(score))
        assert n_orders == len(seconds)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (seconds < estimate).mean() <= quantile + 0.002
            assert (seconds <= estimate).mean() >= quantile - 0.002
    assert not durations_by_score


def assert_frequent_terms(actual, texts):
    exact_counts = Counter(word for text in texts for word in tokenize(text))
    total = exact_counts.total()
    assert {term for term, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for term, estimate, total_tokens in actual:
        assert total_tokens == total and exact_counts[term] >= 0.003 * total
        assert abs(estimate - exact_counts[term]) <= 0.001 * total


def test_frequent_complaint_terms(spark, data):
    texts = run_duckdb_sql(data, COMPLAINTS)[COMMENT_COL].to_pylist()
    assert_frequent_terms(
        complaints.approx_complaint_terms(spark, data).collect(), texts
    )


def test_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    texts = [
        f"common{i % 30} " + " ".join(f"rare{i}_{j}" for j in range(5))
        for i in range(12_000)
    ]
    reviews_df = create_order_fact_df(
        spark, [{COMMENT_COL: text} for text in texts]
    ).coalesce(2)
    assert_frequent_terms(sketches.frequent_terms(reviews_df).collect(), texts)


def test_odds_ratios_minimise_regularised_loss(spark, data):
    features_sql = f"""
        SELECT delivery = 'late' AS late, arrived IS NULL AS undelivered,
               coalesce(review_score < 3, false) AS low_score,
               coalesce(model_sentiment = 'negative', false) AS negative_text,
               order_no > 1 AS "returning", true AS intercept, repeat_90d
        FROM {OBSERVED_ORDERS}
    """
    design_matrix = run_duckdb_sql(data, features_sql).to_pandas().astype(float)
    outcome = design_matrix.pop("repeat_90d")
    fitted = retention.repeat_purchase_odds(spark, data).toPandas().set_index("feature")
    assert fitted.n_orders.to_dict() == design_matrix.sum().to_dict()
    weights = np.log(fitted.odds_ratio)
    penalty = weights.mul(pd.Series({"intercept": 0}), fill_value=1)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - outcome)
        + penalty
    )
    assert gradient.abs().max() < 1e-6


def test_odds_ratios_are_null_for_single_class_outcome(spark):
    buyers = [
        {PERSON_KEY: str(year), PURCHASED: datetime(year, 1, 1)}
        for year in (2021, 2022)
    ]
    orders_df = create_order_fact_df(spark, buyers)
    null_review_exprs = ("int(NULL) AS review_score", "string(NULL) AS model_sentiment")
    observed_df = repeats.observed_orders(orders_df).selectExpr("*", *null_review_exprs)
    fitted = repeat_causes.odds_ratios(observed_df).collect()
    assert [row[1:] for row in fitted] == [(n, None) for n in (0, 1, 0, 0, 0, 1)]
