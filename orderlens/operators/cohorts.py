"""Monthly cohort analysis: customer retention and revenue by months since first purchase.

``customer_key`` is the column that identifies a customer. The default ``customer_id`` is issued per
order and so shows almost no retention; ``customer_unique_id`` is stable across orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.numbers import total_amount
from orderlens.functions.times import calendar_months, month_start
from orderlens.operators.joins import skew_aware_join
from orderlens.operators.star_schema import dated_orders
from orderlens.schemas import PURCHASED
from orderlens.sources.scratch import materialize

_COHORT_KEYS = ("cohort_month", "month_number")


def first_purchase_month(
    orders: DataFrame, customer_key: str = "customer_id"
) -> DataFrame:
    """Return each customer's first purchase month, or null if they have no dated orders."""
    return (
        orders.filter(f"{customer_key} IS NOT NULL")
        .groupBy(customer_key)
        .agg(month_start(F.min(PURCHASED)).alias("cohort_month"))
    )


def with_cohort(orders: DataFrame, customer_key: str = "customer_id") -> DataFrame:
    """Add ``cohort_month``, ``order_month`` and ``month_number``, dropping null customer keys.

    The input is read three times, so it is materialized. Select only the required columns first.
    """
    orders = materialize(orders)
    return (
        skew_aware_join(
            orders, first_purchase_month(orders, customer_key), customer_key, "inner"
        )
        .withColumn("order_month", month_start(PURCHASED))
        .withColumn("month_number", calendar_months("cohort_month", "order_month"))
    )


def active_months(
    orders: DataFrame, customer_key: str = "customer_id", *measures: Column
) -> DataFrame:
    """Return one row per customer and active month, with the customer's cohort.

    Orders are pre-aggregated by month, so the window that finds the cohort month sees at most one
    row per calendar month, even for high-volume customers.
    """
    return (
        orders.filter(f"{customer_key} IS NOT NULL")
        .groupBy(customer_key, month_start(PURCHASED).alias("order_month"))
        .agg(*aliased_exprs(n_orders="count(*)"), *measures)
        .withColumn(
            "cohort_month",
            F.expr(f"min(order_month) OVER (PARTITION BY {customer_key})"),
        )
        .withColumn("month_number", calendar_months("cohort_month", "order_month"))
    )


def retention(orders: DataFrame, customer_key: str = "customer_id") -> DataFrame:
    """Count active customers by cohort and month offset; undated orders have a null offset.

    Each customer's set has at most one entry per calendar month, so a single shuffle by customer
    is enough.
    """
    # Wrap the month in a struct because collect_set drops nulls.
    months = F.collect_set(F.struct(month_start(PURCHASED).alias("start")))
    return (
        orders.filter(f"{customer_key} IS NOT NULL")
        .groupBy(customer_key)
        .agg(months.alias("months"))
        .selectExpr(
            "array_min(months.start) AS cohort_month", "explode(months.start) AS month"
        )
        .groupBy(
            "cohort_month",
            calendar_months("cohort_month", "month").alias("month_number"),
        )
        .agg(*aliased_exprs(active_customers="count(*)"))
    )


def retention_rates(orders: DataFrame, customer_key: str) -> DataFrame:
    """Return the ``retention`` counts with cohort size and retention rate added."""
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.expr("max(active_customers) OVER (PARTITION BY cohort_month)")
    counts = retention(orders, customer_key).withColumn("cohort_size", cohort_size)
    return counts.selectExpr("*", "active_customers / cohort_size AS retention")


def revenue(orders: DataFrame, customer_key: str) -> DataFrame:
    """Return revenue by cohort and month offset, with running totals overall and per customer."""
    total_revenue = total_amount("payment_value").alias("revenue")
    cumulative_window = "OVER (PARTITION BY cohort_month ORDER BY month_number)"
    return (
        active_months(dated_orders(orders), customer_key, total_revenue)
        .groupBy(*_COHORT_KEYS)
        .agg(
            *aliased_exprs(
                n_orders="sum(n_orders)", revenue="sum(revenue)", buyers="count(*)"
            )
        )
        .selectExpr(
            *_COHORT_KEYS,
            "n_orders",
            "revenue",
            f"sum(revenue) {cumulative_window} AS cumulative_revenue",
            f"sum(revenue) {cumulative_window} / first(buyers) {cumulative_window} AS revenue_per_person",
        )
    )
