"""Segmentation job: compute RFM segments, their profiles and their review sentiment."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from orderlens.operators import rfm, segments
from orderlens.operators.joins import skew_aware_join
from orderlens.plans.sentiment_report import REVIEWS
from orderlens.schemas import PERSON_KEY, PURCHASED
from orderlens.session import run_concurrently
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import materialize
from orderlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SEGMENTS, PROFILES, CROSSTAB = OUTPUTS = (
    "customer_rfm_segments",
    "segment_profiles",
    "segment_sentiment_crosstab",
)


def run(
    warehouse: Warehouse, results: ResultFolder, k: int = segments.N_SEGMENTS
) -> None:
    """Fit the segments once and write the results. The crosstab requires scored reviews."""
    segmented = segments.segment(rfm.features(warehouse.table("fact_orders")), k)
    reports = {SEGMENTS: segmented, PROFILES: segments.profile_segments(segmented)}
    scored = results.read_optional(REVIEWS)
    if scored is None:
        logger.info("Skipping the sentiment crosstab, as there are no scored reviews.")
        results.withdraw(CROSSTAB)
    else:
        reports[CROSSTAB] = segments.sentiment_crosstab(scored, segmented)
    run_concurrently(
        results.spark, (partial(results.write, *pair) for pair in reports.items())
    )


def read_customer_segment_metrics(results: ResultFolder) -> DataFrame:
    """Read the results as one row per customer, joined with segment-level metrics."""
    means = (f"{name} AS mean_{name}" for name in rfm.FEATURES)
    metrics = results.read(PROFILES).selectExpr("segment", "customer_count", *means)
    crosstab = results.read_optional(CROSSTAB)
    if crosstab is not None:
        metrics = metrics.join(crosstab, "segment", "left")
    customers = results.read(SEGMENTS)
    return skew_aware_join(customers, metrics, "segment").select(
        *customers.columns, *metrics.columns[1:]
    )


def save_segments_as_of(
    orders: DataFrame, cutoff_date: date, model_location: str
) -> DataFrame:
    """Fit and save a model on orders before ``cutoff_date`` and return each person's segment."""
    prior_orders = orders.filter(f"date({PURCHASED}) < DATE '{cutoff_date}'")
    features = materialize(rfm.features(prior_orders, PERSON_KEY))
    model = segments.fit(features)
    model.save(orders.sparkSession, model_location)
    return model.assign(features)


def compute_migration(
    orders: DataFrame, prior_assignments: DataFrame, model_location: str
) -> DataFrame:
    """Assign each person a current segment with the saved model, alongside their prior segment."""
    model = segments.SegmentModel.load(orders.sparkSession, model_location)
    old_segments = prior_assignments.selectExpr(PERSON_KEY, "segment AS old_segment")
    return model.assign(
        rfm.features(orders, PERSON_KEY).join(old_segments, PERSON_KEY, "left"),
        "new_segment",
    )
