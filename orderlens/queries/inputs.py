"""Shared query input loaders, each reading only the exports it needs."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import sentiment, star_schema
from orderlens.operators.scorers import MODEL_WINDOW, Lexicon, LexiconScorer
from orderlens.plans.order_changes import OrderDetails
from orderlens.sources.exports import read_export
from orderlens.sources.scratch import create_scratch_folder
from orderlens.sources.warehouse import Warehouse


def load_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    payments: bool = False,
    scores: bool = False,
    reviews: bool = False,
    persons: bool = False,
) -> DataFrame:
    """Load orders with parsed timestamps, optionally joining payment, latest review and person.

    ``reviews`` adds the review score and comment; ``scores`` adds only the score.
    """
    orders = star_schema.parse_order_times(read_export(spark, data_dir, "raw_orders"))
    if payments:
        orders = star_schema.with_payment(
            orders, read_export(spark, data_dir, "raw_payments")
        )
    if reviews or scores:
        add_review = (
            star_schema.with_review if reviews else star_schema.with_review_score
        )
        orders = add_review(orders, read_export(spark, data_dir, "raw_reviews"))
    if persons:
        orders = star_schema.with_customer(
            orders, read_export(spark, data_dir, "raw_customers")
        )
    return orders


def load_order_details(spark: SparkSession, data_dir: str) -> OrderDetails:
    export_names = ("raw_customers", "raw_payments", "raw_reviews")
    return OrderDetails(*(read_export(spark, data_dir, name) for name in export_names))


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_export(spark, data_dir, "sentiment_lexicon"))


def default_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    """Return the standard reports' scorer, which truncates text to a transformer's token limit."""
    return LexiconScorer(load_lexicon(spark, data_dir), max_tokens=MODEL_WINDOW)


def whole_text_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return LexiconScorer(load_lexicon(spark, data_dir))


def load_scored_orders(
    spark: SparkSession, data_dir: str, payments: bool = False
) -> DataFrame:
    """Load all orders, adding text sentiment for those with a written review."""
    orders = load_orders(spark, data_dir, payments=payments, reviews=True)
    return sentiment.with_text_sentiment(orders, default_scorer(spark, data_dir))


def load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews that the default scorer classifies as negative."""
    orders = load_orders(spark, data_dir, reviews=True)
    scored = sentiment.score_reviews(orders, default_scorer(spark, data_dir))
    return sentiment.negative_reviews(scored)


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, **extra_tables: DataFrame
) -> Warehouse:
    """Write the order fact table to a temporary warehouse that lasts until the application ends."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    orders = load_orders(spark, data_dir, payments=True, reviews=True)
    warehouse.replace({"fact_orders": orders, **extra_tables})
    return warehouse
