"""Order funnel queries: drop-off, delivery times and their effect on ratings."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import delivery, funnel, scorecards, star_schema
from orderlens.plans import funnel_report as report
from orderlens.queries.inputs import (
    load_orders,
    load_scored_orders,
    create_temp_warehouse,
)
from orderlens.queries.warehouse import dim_product
from orderlens.sources.exports import read_export
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import create_scratch_folder


def funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with counts of purchased, approved, shipped, delivered and reviewed orders."""
    return funnel.stage_counts(load_orders(spark, data_dir, scores=True))


def funnel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stage counts to one row per stage for charting."""
    return funnel.unpivot_stage_counts(funnel_stage_counts(spark, data_dir)).drop(
        "n_previous"
    )


def funnel_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off percentage at each stage, with chart labels."""
    return funnel.drop_off(funnel_stage_counts(spark, data_dir))


def funnel_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel by customer state and purchase month."""
    orders = load_orders(spark, data_dir, scores=True)
    customers = read_export(spark, data_dir, "raw_customers")
    orders_with_state = star_schema.with_customer(orders, customers, "customer_state")
    return funnel.monthly_funnel(orders_with_state, "customer_state")


def funnel_exit_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, payment value and ratings by last stage reached and order status."""
    return funnel.exit_stages(load_orders(spark, data_dir, payments=True, scores=True))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the durations between consecutive funnel stages."""
    return funnel.stage_durations(load_orders(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open and overdue orders."""
    return funnel.open_backlog(load_orders(spark, data_dir))


def delivered_reviewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery days for all delivered orders with a review score, including outliers."""
    rated = delivery.delivered_and_reviewed(load_orders(spark, data_dir, scores=True))
    return rated.select("order_id", "review_score", "delivery_days")


def delivery_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery days for rated orders delivered within 60 days."""
    rated = delivery.rated_deliveries(load_orders(spark, data_dir, scores=True))
    return rated.select("order_id", "review_score", "delivery_days")


def delivery_days_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delivery days for each review score."""
    return delivery.days_by_review_score(load_orders(spark, data_dir, scores=True))


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by days past the estimated delivery date."""
    return delivery.score_by_lateness(load_orders(spark, data_dir, scores=True))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate delivery time percentiles for each review score."""
    return delivery.approx_percentiles(load_orders(spark, data_dir, scores=True))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, delivery and rating metrics for each seller."""
    items = read_export(spark, data_dir, "raw_order_items")
    return scorecards.seller_scorecard(items, load_orders(spark, data_dir, scores=True))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery, rating and review sentiment metrics for each product category."""
    return scorecards.category_scorecard(
        read_export(spark, data_dir, "raw_order_items"),
        dim_product(spark, data_dir),
        load_scored_orders(spark, data_dir),
    )


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the funnel job and read its metrics back from the output files."""
    results = ResultFolder(spark, create_scratch_folder(spark, "results"))
    report.run(create_temp_warehouse(spark, data_dir), results)
    return report.read_metrics(results)
