"""Queries for cohort retention, repeat purchases and churn drivers."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    cohorts,
    repeat_causes,
    repeats,
    sketches,
    themes,
    topics,
)
from orderlens.operators.sentiment import score_reviews, with_text_sentiment
from orderlens.operators.star_schema import latest_review
from orderlens.plans import synthesis_report as report
from orderlens.queries.inputs import default_scorer, load_orders, create_temp_warehouse
from orderlens.queries.sentiment import negative_reviews
from orderlens.queries.warehouse import dim_customer
from orderlens.schemas import PERSON_KEY, PURCHASED
from orderlens.sources.exports import read_export
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import create_scratch_folder


def first_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's cohort, defined as the month of their first purchase."""
    return cohorts.first_purchase_month(
        load_orders(spark, data_dir, persons=True), PERSON_KEY
    )


def orders_with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its person's cohort and month offset, for downstream analyses."""
    orders = load_orders(spark, data_dir, persons=True).select(
        "order_id", PERSON_KEY, PURCHASED
    )
    cohort_orders = cohorts.with_cohort(orders, PERSON_KEY)
    return cohort_orders.select(
        "order_id", PERSON_KEY, "cohort_month", "order_month", "month_number"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customer IDs by cohort month and months since first purchase."""
    return cohorts.retention(load_orders(spark, data_dir))


def cohort_retention_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention counts and rates by person, capturing repeat purchases."""
    return cohorts.retention_rates(
        load_orders(spark, data_dir, persons=True), PERSON_KEY
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by monthly person cohort and months since first purchase."""
    return cohorts.revenue(
        load_orders(spark, data_dir, payments=True, persons=True), PERSON_KEY
    )


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active persons per cohort and month."""
    orders = load_orders(spark, data_dir, persons=True)
    return sketches.cohort_sketches(orders, PERSON_KEY).drop("buyers")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers in the trailing 90-day window for each day."""
    return sketches.rolling_active_buyers(
        load_orders(spark, data_dir, persons=True), PERSON_KEY
    )


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its per-buyer sequence number and 90-day repeat purchase flag."""
    history = repeats.purchase_history(load_orders(spark, data_dir, persons=True))
    return history.drop("snapshot_at").withColumnRenamed("repeated", "repeat_90d")


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for time to second purchase, by first-delivery lateness."""
    return repeats.return_curve(load_orders(spark, data_dir, persons=True))


def repeat_loss_from_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of churn attributable to late delivery."""
    observed = repeats.observed_orders(load_orders(spark, data_dir, persons=True))
    return repeats.loss_from_late_delivery(observed)


def repeat_purchase_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 90-day repeat rate for each complaint theme with the baseline rate."""
    observed = repeats.observed_orders(load_orders(spark, data_dir, persons=True))
    reviews = _load_scored_latest_reviews(spark, data_dir)
    return repeat_causes.repeat_rate_by_theme(
        themes.with_review_themes(observed, reviews)
    )


def repeat_purchase_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day repeat rate by learned topic to find churn drivers no theme covers."""
    review_topics = topics.assign_topics(negative_reviews(spark, data_dir))
    observed = repeats.observed_orders(load_orders(spark, data_dir, persons=True))
    topic_names = topics.describe_topics(review_topics, n_examples=0).select(
        "topic", "name"
    )
    return topic_names.join(
        repeat_causes.repeat_rate_by_topic(observed, review_topics), "topic"
    )


def repeat_purchase_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-day repeat rate by review sentiment and delivery status."""
    return repeat_causes.repeat_rate_by_sentiment(
        _load_observed_orders_with_reviews(spark, data_dir)
    )


def repeat_purchase_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat odds ratios for lateness, non-delivery, rating, sentiment and prior orders."""
    return repeat_causes.odds_ratios(
        _load_observed_orders_with_reviews(spark, data_dir)
    )


def synthesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the synthesis job and read back churn attribution by funnel outcome and theme."""
    warehouse = create_temp_warehouse(
        spark, data_dir, dim_customer=dim_customer(spark, data_dir)
    )
    results = ResultFolder(spark, create_scratch_folder(spark, "results"))
    scorer = default_scorer(spark, data_dir)
    results.write(report.REVIEWS, score_reviews(warehouse.table("fact_orders"), scorer))
    report.run(warehouse, results)
    return results.read(report.BY_CAUSE)


def _load_scored_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = latest_review(read_export(spark, data_dir, "raw_reviews"))
    return with_text_sentiment(reviews, default_scorer(spark, data_dir))


def _load_observed_orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observed orders, joining scores last to keep text out of the purchase history step."""
    observed = repeats.observed_orders(load_orders(spark, data_dir, persons=True))
    scored = _load_scored_latest_reviews(spark, data_dir)
    review_labels = scored.select("order_id", "review_score", "model_sentiment")
    return observed.join(review_labels, "order_id", "left")
