"""The order funnel: purchased, approved, shipped, delivered, reviewed.

Stages are counted independently. An order counts in a stage even if it skipped the previous one, so
a later stage can have a higher count. For example, undelivered orders can still be reviewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs, to_sql_literals
from orderlens.functions.labels import exit_stage
from orderlens.functions.numbers import (
    format_count_with_change,
    round_half_even,
    total_amount,
)
from orderlens.functions.times import elapsed_seconds, month_start
from orderlens.operators.distributions import (
    banded_running_counts,
    fill_missing_days,
    quantile,
)
from orderlens.operators.star_schema import dated_orders
from orderlens.schemas import (
    APPROVED,
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    FUNNEL_STAGES,
    FUNNEL_VIEW_COLUMNS,
    PURCHASED,
    SHIPPED,
)

_STAGE_COUNTS = {
    "purchased": "count(*)",
    "approved": f"count({APPROVED})",
    "shipped": f"count({SHIPPED})",
    "delivered": f"count({DELIVERED})",
    "reviewed": "count(review_score)",
}

STEPS = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, SHIPPED),
    "transit": (SHIPPED, DELIVERED),
    "total": (PURCHASED, DELIVERED),
}


def order_stages(orders: DataFrame) -> DataFrame:
    """Select the funnel view columns: each order with its five stages."""
    return orders.selectExpr(*FUNNEL_VIEW_COLUMNS)


def stage_counts(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the orders in each stage, optionally grouped by ``group_cols``."""
    return orders.groupBy(*group_cols).agg(*aliased_exprs(**_STAGE_COUNTS))


def unpivot_stage_counts(counts: DataFrame) -> DataFrame:
    """Unpivot ``stage_counts`` to one row per stage, including the previous stage's count."""
    previous_stages = ("NULL", *FUNNEL_STAGES)
    stack_args = ", ".join(
        f"{i + 1}, '{stage}', {stage}, {previous_stages[i]}"
        for i, stage in enumerate(FUNNEL_STAGES)
    )
    return counts.selectExpr(
        f"stack({len(FUNNEL_STAGES)}, {stack_args}) AS (stage_no, stage, n_orders, n_previous)"
    )


def drop_off(counts: DataFrame) -> DataFrame:
    """Compute each stage's label and percent drop-off from the previous one (negative if a gain)."""
    drop_off_pct = F.expr(
        "if(stage_no = 1, 0, (1 - try_divide(n_orders, n_previous)) * 100)"
    )
    change_pct = F.expr("if(stage_no = 1, NULL, -drop_off_pct)")
    return (
        unpivot_stage_counts(counts)
        .withColumn("drop_off_pct", round_half_even(drop_off_pct, 1))
        .withColumn("label", format_count_with_change("n_orders", change_pct))
        .drop("n_previous")
    )


def monthly_funnel(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute stage counts and the delivery rate by ``group_cols`` and purchase month."""
    counts = stage_counts(
        orders, *group_cols, month_start(PURCHASED).alias("order_month")
    )
    return counts.selectExpr("*", "delivered / purchased AS delivered_rate")


def exit_stages(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, payments and review scores by last stage reached and order status."""
    return (
        orders.groupBy(exit_stage().alias("exit_stage"), "order_status")
        .agg(
            *aliased_exprs(n_orders="count(*)", mean_review_score="avg(review_score)"),
            total_amount("payment_value").alias("payment_value"),
        )
        .selectExpr(
            "exit_stage",
            "order_status",
            "n_orders",
            "n_orders / sum(n_orders) OVER () AS share",
            "payment_value",
            "mean_review_score",
        )
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile duration of each step, in seconds.

    Negative durations are data errors; they are counted but excluded from the statistics.
    """
    counts = (
        orders.select(
            *(
                elapsed_seconds(*timestamp_cols).alias(step)
                for step, timestamp_cols in STEPS.items()
            )
        )
        .unpivot([], list(STEPS), "step", "seconds")
        .groupBy("step", "seconds")
        .count()
        .selectExpr("*", "if(seconds >= 0, count, 0) AS n")
    )
    all_steps = orders.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(STEPS)})) AS step"
    )
    return (
        banded_running_counts(counts, ["step"], "seconds")
        .unionByName(all_steps, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            *aliased_exprs(
                n_orders="coalesce(sum(n), 0)",
                n_negative="sum(if(seconds < 0, count, 0))",
                mean_seconds="try_divide(sum(double(seconds) * n), sum(n))",
            ),
            quantile("seconds", 50).alias("median_seconds"),
            quantile("seconds", 90).alias("p90_seconds"),
        )
    )


def open_backlog(
    orders: DataFrame, closed_statuses: Sequence[str] = ("canceled", "unavailable")
) -> DataFrame:
    """Count purchased, open and overdue orders per day, from the first to the last purchase date.

    To avoid exploding orders into one row per day, each order emits +1 when it becomes open or
    overdue and -1 on delivery. The backlog is the running total of these daily deltas.
    """
    is_closed = (
        f"array_contains(array({to_sql_literals(closed_statuses)}), order_status)"
    )
    eligible_orders = dated_orders(orders).filter(f"{is_closed} IS NOT TRUE")
    intervals = eligible_orders.select(
        *aliased_exprs(
            bought=f"date({PURCHASED})",
            arrived=f"date({DELIVERED})",
            promised=f"date({ESTIMATED_DELIVERY_COL})",
        )
    ).selectExpr(
        "bought",
        "arrived",
        "greatest(bought, promised + 1) AS overdue_from",
        "int(arrived IS NULL OR arrived > bought) AS opens",
        "int(promised IS NOT NULL AND (arrived IS NULL OR arrived > overdue_from)) AS runs_over",
    )
    deltas = intervals.selectExpr(
        """stack(3, bought,       1, opens,  0,
                    overdue_from, 0, 0,      runs_over,
                    arrived,      0, -opens, -runs_over) AS (day, purchased, opened, overran)"""
    )
    daily_deltas = deltas.groupBy("day").agg(
        *aliased_exprs(
            purchased="sum(purchased)", opened="sum(opened)", overran="sum(overran)"
        )
    )
    purchase_day = "if(purchased > 0, day, NULL)"
    in_date_range = (
        f"day BETWEEN min({purchase_day}) OVER () AND max({purchase_day}) OVER ()"
    )
    daily_deltas = daily_deltas.withColumn("in_span", F.expr(in_date_range)).filter(
        "in_span"
    )
    return fill_missing_days(daily_deltas).selectExpr(
        "day",
        "coalesce(purchased, 0) AS purchased",
        "sum(opened) OVER (ORDER BY day) AS open_orders",
        "sum(overran) OVER (ORDER BY day) AS overdue_orders",
    )
