"""Churn drivers: repeat purchase rates by complaint, sentiment and delivery outcome.

``observed`` is the output of ``repeats.observed_orders`` joined with the scored reviews.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.labels import delivery_outcome, exit_stage
from orderlens.functions.numbers import total_amount
from orderlens.functions.times import month_start
from orderlens.operators.themes import explode_themes_with_total
from orderlens.schemas import DELIVERED, PERSON_KEY, create_summary_df

_REPEAT_AGGREGATES = {"n_orders": "count(*)", "n_repeats": "count_if(repeated)"}
_ODDS_COLUMNS = {"feature": "string", "n_orders": "bigint", "odds_ratio": "double"}
_MAX_NEWTON_STEPS = 200


def repeat_rate_by_theme(observed: DataFrame) -> DataFrame:
    """Compare the repeat rate for each complaint theme with that of all other orders."""
    return _compare_one_vs_rest(explode_themes_with_total(observed), "theme")


def repeat_rate_by_topic(
    observed: DataFrame, topic_assignments: DataFrame
) -> DataFrame:
    """Compare the repeat rate for each learned topic with that of all other orders."""
    with_topics = observed.join(
        topic_assignments.select("order_id", "topic"), "order_id", "left"
    )
    exploded = with_topics.selectExpr(
        "repeated", "explode(array_distinct(array(NULL, topic))) AS topic"
    )
    return _compare_one_vs_rest(exploded, "topic")


def _compare_one_vs_rest(df: DataFrame, group_col: str) -> DataFrame:
    """Compare each group's repeat rate with that of all other orders.

    ``df`` must contain each order once per group it belongs to and once with a null group.
    """
    counts = df.groupBy(group_col).agg(*aliased_exprs(**_REPEAT_AGGREGATES))
    # The null group holds the grand totals, so max() over all groups returns them.
    baseline_rate = "try_divide(max(n_repeats) OVER () - n_repeats, max(n_orders) OVER () - n_orders)"
    return (
        counts.selectExpr(
            "*",
            "n_repeats / n_orders AS repeat_rate",
            f"{baseline_rate} AS baseline_rate",
        )
        .filter(f"{group_col} IS NOT NULL")
        .selectExpr("*", "try_divide(baseline_rate, repeat_rate) AS times_less_likely")
    )


def repeat_rate_by_sentiment(observed: DataFrame) -> DataFrame:
    """Compute the repeat rate by text sentiment (``none`` if no text) and delivery outcome."""
    group_cols = ("sentiment", "delivery")
    return (
        observed.groupBy(
            *aliased_exprs(sentiment="coalesce(model_sentiment, 'none')"),
            delivery_outcome().alias("delivery"),
            PERSON_KEY,
        )
        .agg(*aliased_exprs(**_REPEAT_AGGREGATES))
        .groupBy(*group_cols)
        .agg(
            *aliased_exprs(
                n_orders="sum(n_orders)",
                n_persons="count(*)",
                n_repeats="sum(n_repeats)",
            )
        )
        .selectExpr("*", "n_repeats / n_orders AS repeat_rate")
    )


def loss_by_cause(observed: DataFrame) -> DataFrame:
    """Attribute churn to each combination of funnel outcome and main complaint theme.

    ``expected_repeats`` uses a baseline repeat rate from orders of the same month that were
    delivered on time without a complaint. Months with no baseline orders are excluded.
    """
    outcome = F.when(delivery_outcome() == "late", "late").otherwise(exit_stage())
    main_theme = (
        "array_min(transform(themes, t -> struct(-t.n_hits, t.theme AS theme))).theme"
    )
    monthly_stats = observed.groupBy(
        month_start("purchased_at").alias("month"),
        outcome.alias("outcome"),
        *aliased_exprs(theme=f"coalesce({main_theme}, 'none')"),
    ).agg(
        *aliased_exprs(**_REPEAT_AGGREGATES),
        total_amount("payment_value").alias("payment_value"),
    )
    baseline_orders, baseline_repeats = (
        f"max(if(outcome = 'delivered' AND theme = 'none', {name}, NULL)) OVER (PARTITION BY month)"
        for name in _REPEAT_AGGREGATES
    )
    sum_exprs = {
        name: f"sum({name})" for name in (*_REPEAT_AGGREGATES, "payment_value")
    }
    share_expr = (
        "try_divide(expected_repeats - n_repeats, sum(n_orders - n_repeats) OVER ())"
    )
    return (
        monthly_stats.selectExpr(
            "*", f"{baseline_repeats} / {baseline_orders} AS usual_rate"
        )
        .filter("usual_rate IS NOT NULL")
        .groupBy("outcome", "theme")
        .agg(*aliased_exprs(**sum_exprs, expected_repeats="sum(n_orders * usual_rate)"))
        .selectExpr("*", f"round({share_expr}, 8) AS attributable_share")
    )


def _features() -> dict[str, Column]:
    return {
        "late": delivery_outcome() == "late",
        "undelivered": F.isnull(DELIVERED),
        "low_score": F.expr("(review_score < 3) IS TRUE"),
        "negative_text": F.expr("model_sentiment <=> 'negative'"),
        "returning": F.expr("order_no > 1"),
    }


def odds_ratios(observed: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit a ridge logistic regression of repeat purchase and return each feature's odds ratio.

    The five binary features have 32 combinations, whose counts are sufficient statistics for the
    loss. A single aggregation therefore replaces the repeated scans of an iterative solver.
    """
    features = _features()
    count_rows = (
        observed.groupBy(*features.values())
        .agg(*aliased_exprs(**_REPEAT_AGGREGATES))
        .collect()
    )
    table = np.array(sorted(count_rows), dtype=float).reshape(-1, len(features) + 2)
    design = np.column_stack([table[:, :-2], np.ones(len(table))])
    order_counts = table[:, -2]
    repeat_counts = table[:, -1]
    feature_names = [*features, "intercept"]
    ratios = [None] * len(feature_names)
    if 0 < repeat_counts.sum() < order_counts.sum():
        penalties = np.array([l2_penalty] * len(features) + [0])
        ratios = np.exp(
            _fit_logistic(design, order_counts, repeat_counts, penalties)
        ).tolist()
    rows = zip(feature_names, (order_counts @ design).astype(int).tolist(), ratios)
    return create_summary_df(observed.sparkSession, rows, _ODDS_COLUMNS)


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the L2-penalised log loss using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (trials * probs - successes) + penalties * weights
        hessian = design.T * (trials * probs * (1 - probs)) @ design + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-4 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-12:
            break
    return weights
