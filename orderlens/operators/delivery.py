"""Metrics relating delivery time and delay to review scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.numbers import round_half_even
from orderlens.functions.times import calendar_days, elapsed_seconds
from orderlens.schemas import DELIVERED, ESTIMATED_DELIVERY_COL, PURCHASED

# Deliveries outside this inclusive range of days are treated as outliers.
DELIVERY_DAYS_BOUNDS = (0, 60)


def bounded_delivery_days(bounds: tuple[int, int] = DELIVERY_DAYS_BOUNDS) -> Column:
    """Return the calendar days from purchase to delivery, or null if outside ``bounds``."""
    days = calendar_days(PURCHASED, DELIVERED)
    return F.when(days.between(*bounds), days)


def is_delivered_and_reviewed() -> Column:
    """Return whether an order has both a delivery timestamp and a review score."""
    return F.expr(f"{DELIVERED} IS NOT NULL AND review_score IS NOT NULL")


def delivered_and_reviewed(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders with a review score and add ``delivery_days``."""
    reviewed_orders = orders.filter(is_delivered_and_reviewed())
    return reviewed_orders.withColumn(
        "delivery_days", calendar_days(PURCHASED, DELIVERED)
    )


def rated_deliveries(
    orders: DataFrame, bounds: tuple[int, int] = DELIVERY_DAYS_BOUNDS
) -> DataFrame:
    """Return delivered, reviewed orders with ``delivery_days`` within ``bounds``."""
    return delivered_and_reviewed(orders).filter(
        F.col("delivery_days").between(*bounds)
    )


def days_by_review_score(
    orders: DataFrame, bounds: tuple[int, int] = DELIVERY_DAYS_BOUNDS
) -> DataFrame:
    """Compute mean delivery days per review score, rounded to one decimal place."""
    return (
        rated_deliveries(orders, bounds)
        .groupBy("review_score")
        .agg(round_half_even(F.avg("delivery_days"), 1).alias("delivery_days"))
    )


def score_by_lateness(orders: DataFrame) -> DataFrame:
    """Aggregate review scores by calendar days from estimated to actual delivery."""
    return (
        orders.withColumn("days_late", calendar_days(ESTIMATED_DELIVERY_COL, DELIVERED))
        .filter("days_late IS NOT NULL AND review_score IS NOT NULL")
        .groupBy("days_late")
        .agg(
            *aliased_exprs(
                n_orders="count(*)",
                mean_review_score="avg(review_score)",
                negative_share="count_if(review_score < 3) / count(*)",
            )
        )
    )


def approx_percentiles(orders: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery seconds for each review score."""
    percentiles_sql = f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {round(1 / relative_error)})"
    return (
        orders.withColumn("seconds", elapsed_seconds(PURCHASED, DELIVERED))
        .filter("seconds >= 0")
        .groupBy("review_score")
        .agg(*aliased_exprs(n_orders="count(*)", percentiles=percentiles_sql))
        .selectExpr(
            "review_score",
            "n_orders",
            "percentiles[0] AS p50_seconds",
            "percentiles[1] AS p90_seconds",
            "percentiles[2] AS p99_seconds",
        )
    )
