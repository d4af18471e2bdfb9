"""Queries for review text sentiment and its agreement with star ratings."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import sentiment, star_model
from orderlens.plans import sentiment_report as report
from orderlens.queries.inputs import (
    default_scorer,
    load_lexicon,
    load_orders,
    create_temp_warehouse,
    whole_text_scorer,
)
from orderlens.schemas import COMMENT_COL
from orderlens.sources.exports import read_export
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2022, 9, 1)


def written_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose latest review has a comment eligible for scoring."""
    return sentiment.written_reviews(load_orders(spark, data_dir, reviews=True))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score review texts in batches, returning a star label and confidence for each."""
    reviews = read_export(spark, data_dir, "raw_reviews")
    return sentiment.score_texts(reviews, default_scorer(spark, data_dir).in_batches())


def reviews_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each written review with its rating-based and text-based sentiment."""
    orders = load_orders(spark, data_dir, reviews=True)
    return sentiment.score_reviews(orders, default_scorer(spark, data_dir))


def whole_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each written review from its full text, without truncating to a model's token limit."""
    scorer = whole_text_scorer(spark, data_dir)
    return sentiment.score_reviews(load_orders(spark, data_dir, reviews=True), scorer)


def negative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with negative full-text sentiment, regardless of rating."""
    return sentiment.negative_reviews(whole_text_sentiment(spark, data_dir))


def sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between text sentiment and star ratings."""
    return sentiment.agreement(reviews_with_sentiment(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count written reviews by text sentiment and star rating."""
    return sentiment.count_by_sentiment(reviews_with_sentiment(spark, data_dir))


def divergent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose text contradicts their rating, such as sarcastic five-star reviews."""
    return sentiment.divergent_reviews(reviews_with_sentiment(spark, data_dir))


def rule_based_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review from -1 to 1 with a fast rule-based baseline that handles negation."""
    reviews = written_reviews(spark, data_dir).select("order_id", COMMENT_COL)
    return sentiment.with_rule_sentiment(reviews, load_lexicon(spark, data_dir)).drop(
        COMMENT_COL
    )


def train_sentiment_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on reviews of orders before ``holdout_start`` and predict star ratings from text."""
    result = star_model.train_and_predict(
        load_orders(spark, data_dir, reviews=True), holdout_start
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Agreement on held-out reviews: %s",
            result.held_out_agreement().first().label,
        )
    return result.predictions.drop(COMMENT_COL)


def held_out_agreement(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Compute the trained model's agreement with holdout ratings, by rating sentiment."""
    result = star_model.train_and_predict(
        load_orders(spark, data_dir, reviews=True), holdout_start
    )
    return result.held_out_agreement(["rating_sentiment"])


def scorer_comparison(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Compare the lexicon, rule-based and trained scorers on the same holdout ratings."""
    result = star_model.train_and_predict(
        load_orders(spark, data_dir, reviews=True), holdout_start
    )
    return result.against_baselines(load_lexicon(spark, data_dir))


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job and read back the scored reviews, joined with their topics."""
    results = ResultFolder(spark, create_scratch_folder(spark, "results"))
    warehouse = create_temp_warehouse(spark, data_dir)
    report_output = report.run(warehouse, results, default_scorer(spark, data_dir))
    return results.read(report.REVIEWS).join(
        report_output.review_topics, "order_id", "left"
    )
