"""Queries for customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import rfm, segments, sentiment, star_schema, themes
from orderlens.plans import segmentation_report as report
from orderlens.queries.inputs import (
    default_scorer,
    load_orders,
    create_temp_warehouse,
    whole_text_scorer,
)
from orderlens.queries.sentiment import reviews_with_sentiment
from orderlens.schemas import PERSON_KEY, PURCHASED, RESULT_SCHEMAS
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import create_scratch_folder

SEGMENTS_AS_OF = date(2022, 7, 1)


def dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with a purchase timestamp, which are the input to the RFM features."""
    orders = star_schema.dated_orders(load_orders(spark, data_dir, payments=True))
    return orders.select("order_id", "customer_id", PURCHASED, "payment_value")


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest purchase timestamp, from which recency is measured."""
    return star_schema.get_snapshot_time(load_orders(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features for each customer ID."""
    return rfm.features(load_orders(spark, data_dir, payments=True))


def rfm_features_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features for each person, capturing repeat purchases."""
    return rfm.features(
        load_orders(spark, data_dir, payments=True, persons=True), PERSON_KEY
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer RFM features to zero mean and unit variance for clustering."""
    return rfm.standardize(rfm_features(spark, data_dir))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM quintile scores (1 to 5) for each person."""
    return rfm.quintile_scores(rfm_features_by_person(spark, data_dir), PERSON_KEY)


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs into four RFM segments."""
    return segments.segment(rfm_features(spark, data_dir))


def person_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster persons into four RFM segments to identify loyal and high-spending buyers."""
    return segments.segment(rfm_features_by_person(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return segments.sizes(customer_rfm_segments(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and mean RFM features of each customer segment."""
    return segments.profile_segments(customer_rfm_segments(spark, data_dir))


def reviews_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored review with its customer's segment, for per-segment review analysis."""
    orders = load_orders(spark, data_dir, reviews=True)
    segmented = segments.with_segment(orders, customer_rfm_segments(spark, data_dir))
    scored = sentiment.score_reviews(
        segmented, whole_text_scorer(spark, data_dir), "segment"
    )
    return scored.select(*RESULT_SCHEMAS[report.REVIEWS], "segment")


def complaints_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint theme shares by segment; unsegmented customers are grouped under null."""
    orders = load_orders(spark, data_dir, payments=True, reviews=True)
    segmented = segments.with_segment(orders, customer_rfm_segments(spark, data_dir))
    scored = sentiment.with_text_sentiment(
        segmented, whole_text_scorer(spark, data_dir)
    )
    return themes.theme_shares_by_group(themes.with_themes(scored), "segment")


def segment_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of negative, neutral and positive reviews in each customer segment."""
    scored = reviews_with_sentiment(spark, data_dir)
    return segments.sentiment_crosstab(scored, customer_rfm_segments(spark, data_dir))


def refine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean features of person segments refitted from known centroids to keep IDs stable."""
    return segments.mean_features(
        segments.refit_segments(rfm_features_by_person(spark, data_dir))
    )


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate clustering quality for two to eight segments to validate the choice of four."""
    return segments.sweep_segment_counts(rfm_features(spark, data_dir))


def segment_migration(
    spark: SparkSession, data_dir: str, cutoff_date: date = SEGMENTS_AS_OF
) -> DataFrame:
    """Return each person's segment at ``cutoff_date`` and current segment under the same model."""
    orders = load_orders(spark, data_dir, payments=True, persons=True)
    model_location = create_scratch_folder(spark, "segments")
    previous_segments = report.save_segments_as_of(orders, cutoff_date, model_location)
    return report.compute_migration(orders, previous_segments, model_location)


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and read back the customers with their segment metrics."""
    warehouse = create_temp_warehouse(spark, data_dir)
    results = ResultFolder(spark, create_scratch_folder(spark, "results"))
    scorer = default_scorer(spark, data_dir)
    results.write(
        report.REVIEWS, sentiment.score_reviews(warehouse.table("fact_orders"), scorer)
    )
    report.run(warehouse, results)
    return report.read_customer_segment_metrics(results)
