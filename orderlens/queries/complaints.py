"""Complaint queries over negative reviews: learned topics, keyword themes, terms and phrases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import sentiment, sketches, terms, themes, topics
from orderlens.operators.embeddings import Encoder, WordVectorEncoder
from orderlens.operators.topic_finders import DensityTopicFinder
from orderlens.queries.inputs import (
    default_scorer,
    load_complaints,
    load_orders,
    load_scored_orders,
    whole_text_scorer,
)
from orderlens.queries.sentiment import negative_reviews, reviews_with_sentiment
from orderlens.schemas import COMMENT_COL, PURCHASED
from orderlens.sources.exports import read_export
from orderlens.sources.scratch import materialize, create_scratch_folder

NEW_COMPLAINTS_FROM = date(2022, 7, 1)


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each negative review a complaint topic learned from the comments."""
    return topics.assign_topics(load_complaints(spark, data_dir)).drop("distance")


def negative_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learned complaint topic with its size, name, top terms and example reviews."""
    return topics.describe_topics(
        topics.assign_topics(load_complaints(spark, data_dir))
    )


def top_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of the topic table with their share of negative reviews."""
    assignments = topics.assign_topics(load_complaints(spark, data_dir))
    return topics.top_topics(topics.describe_topics(assignments, n_examples=0))


def embedding_topics(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Find complaint topics by density-based clustering of review embeddings, separating outliers.

    The default encoder sums vectors from ``word_vectors``. An ``OnnxEncoder`` can be used instead.
    """
    encoder = encoder or WordVectorEncoder(read_export(spark, data_dir, "word_vectors"))
    reviews = negative_reviews(spark, data_dir)
    return topics.describe_topics(
        topics.assign_topics(reviews, DensityTopicFinder(), encoder)
    )


def density_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint topics by density-based clustering of embeddings trained on the reviews."""
    reviews = negative_reviews(spark, data_dir)
    return topics.describe_topics(topics.assign_topics(reviews, DensityTopicFinder()))


def apply_saved_topics(
    spark: SparkSession, data_dir: str, cutoff_date: date = NEW_COMPLAINTS_FROM
) -> DataFrame:
    """Fit and save a topic model on old complaints, then apply it to both old and new ones."""
    orders = load_orders(spark, data_dir, reviews=True)
    scored = sentiment.score_reviews(
        orders, whole_text_scorer(spark, data_dir), PURCHASED
    )
    is_new = f"(date({PURCHASED}) >= DATE '{cutoff_date}') IS TRUE AS is_new"
    complaints = materialize(
        sentiment.negative_reviews(scored).selectExpr("order_id", COMMENT_COL, is_new)
    )
    model = topics.fit_topics(complaints.filter("NOT is_new")).model
    if model is None:
        return complaints.selectExpr("*", "int(NULL) AS topic")
    location = create_scratch_folder(spark, "topics")
    model.save(spark, location)
    return topics.TopicModel.load(spark, location).assign(complaints)


def complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the themes of each negative review, such as delivery, quality or wrong item."""
    return _load_theme_rows(spark, data_dir).select("order_id", "theme", "n_hits")


def theme_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms for each theme."""
    return terms.top_terms(_load_theme_rows(spark, data_dir), "theme")


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 bigrams most characteristic of negative reviews."""
    return terms.complaint_phrases(reviews_with_sentiment(spark, data_dir))


def approx_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of the most frequent complaint terms, to within 0.1% of the total tokens."""
    return sketches.frequent_terms(load_complaints(spark, data_dir))


def complaint_theme_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each theme's monthly share of written reviews."""
    orders = load_orders(spark, data_dir, reviews=True)
    scored = sentiment.score_reviews(orders, default_scorer(spark, data_dir), PURCHASED)
    return themes.monthly_trend(themes.with_themes(scored))


def complaints_by_funnel_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint theme shares by funnel exit stage."""
    orders = load_scored_orders(spark, data_dir, payments=True)
    return themes.theme_shares_by_funnel_exit(themes.with_themes(orders))


def _load_theme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return themes.explode_themes(themes.with_themes(load_complaints(spark, data_dir)))
