"""The funnel job: stage counts, delivery time by review score and monthly cohorts."""

from functools import partial

from pyspark.sql import DataFrame

from orderlens.operators import cohorts, delivery, funnel
from orderlens.session import run_concurrently
from orderlens.sources.results import ResultFolder
from orderlens.sources.warehouse import Warehouse

OUTPUTS = (
    "funnel_stage_counts",
    "delivery_days_by_review_score",
    "cohort_retention_raw",
)


def run(warehouse: Warehouse, results: ResultFolder) -> None:
    """Compute the three reports from ``fact_orders``, overwriting previous results."""
    orders = warehouse.table("fact_orders")
    reports = (
        funnel.stage_counts(orders),
        delivery.days_by_review_score(orders),
        cohorts.retention(orders),
    )
    run_concurrently(
        results.spark, (partial(results.write, *args) for args in zip(OUTPUTS, reports))
    )


def read_metrics(results: ResultFolder) -> DataFrame:
    """Read the results as one row per metric, including the drop-off between funnel stages."""
    stage_counts, delivery_days, retention = map(results.read, OUTPUTS)
    stage_metrics = funnel.drop_off(stage_counts).selectExpr(
        "stage AS item",
        "stack(2, 'stage_count', double(n_orders), 'drop_off', drop_off_pct) AS (report, value)",
    )
    delivery_metrics = delivery_days.selectExpr(
        "'delivery_days' AS report",
        "string(review_score) AS item",
        "delivery_days AS value",
    )
    cohort_metrics = retention.selectExpr(
        "'cohort' AS report",
        "string(cohort_month) AS item",
        "month_number",
        "double(active_customers) AS value",
    )
    return cohort_metrics.unionByName(
        stage_metrics.unionByName(delivery_metrics), allowMissingColumns=True
    )
