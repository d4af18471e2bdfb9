"""Streaming jobs for reviews. Scoring runs per micro-batch, so any scorer can be used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.labels import SENTIMENTS
from orderlens.functions.text import has_text
from orderlens.functions.times import parse_date
from orderlens.operators import sentiment, star_schema
from orderlens.operators.scorers import Scorer
from orderlens.schemas import COMMENT_COL
from orderlens.streaming.job import (
    StreamingJob,
    add_counts_idempotently,
    deduplicate_stream,
)


class _ScoringJob(StreamingJob):
    def __init__(self, spark: SparkSession, location: str, scorer: Scorer):
        super().__init__(spark, location)
        self.scorer = scorer


class LatestReview(_ScoringJob):
    """Tracks each order's latest review and its text sentiment."""

    key = "order_id"
    columns = {
        "order_id": "string",
        "review_id": "string",
        "review_score": "int",
        COMMENT_COL: "string",
        "model_stars": "int",
        "model_sentiment": "string",
    }

    def changes(self, reviews: DataFrame) -> DataFrame:
        return star_schema.latest_review(reviews)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(sentiment.with_text_sentiment(batch_df, self.scorer))


class DailySentiment(_ScoringJob):
    """Counts reviews with text by answer date and sentiment. Duplicate rows are counted once."""

    key = "day"
    columns = {
        "day": "date",
        **dict.fromkeys(("n_reviews", *SENTIMENTS, "n_agreeing"), "bigint"),
    }
    output_mode = "append"

    def changes(self, reviews: DataFrame) -> DataFrame:
        # Deduplicate on a row hash to keep the review text out of the state store.
        digest = F.expr("unhex(sha2(to_json(struct(*)), 256)) AS digest")
        day = parse_date("review_answer_timestamp").alias("day")
        text_reviews = reviews.filter(has_text(COMMENT_COL)).select(
            digest, day, "review_score", COMMENT_COL
        )
        return deduplicate_stream(text_reviews.filter("day IS NOT NULL"), ["digest"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_reviews = sentiment.with_text_sentiment(
            sentiment.with_rating_sentiment(batch_df), self.scorer
        )
        daily_counts = scored_reviews.groupBy("day").agg(
            *aliased_exprs(
                n_reviews="count(*)",
                **{
                    label: f"count_if(model_sentiment = '{label}')"
                    for label in SENTIMENTS
                },
                n_agreeing="count_if(rating_sentiment = model_sentiment)",
            )
        )
        add_counts_idempotently(self.table, daily_counts, batch_id)

    def current(self) -> DataFrame:
        agreement = "n_agreeing / n_reviews AS agreement"
        return self.table.read().selectExpr("day", "n_reviews", *SENTIMENTS, agreement)
