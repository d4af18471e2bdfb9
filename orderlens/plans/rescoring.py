"""Incrementally update scored reviews, scoring only new and changed text."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import sentiment
from orderlens.operators.scorers import Scorer
from orderlens.schemas import COMMENT_COL, RESULT_SCHEMAS
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.scratch import materialize

_COLUMNS = RESULT_SCHEMAS["reviews_with_sentiment"]
_MODEL_COLUMNS = ("model_stars", "model_confidence", "model_sentiment")


class ScoredReviews:
    """The table of scored written reviews at ``location``. Use the same scorer across refreshes."""

    def __init__(self, spark: SparkSession, location: str, scorer: Scorer):
        self._table = KeyedTable(spark, location, "order_id", _COLUMNS)
        self._scorer = scorer

    def read(self) -> DataFrame:
        return self._table.read()

    def rebuild(self, orders: DataFrame) -> None:
        """Score all reviews from scratch, for the initial load or after changing the scorer."""
        self._table.replace(sentiment.score_reviews(orders, self._scorer))

    def refresh(self, orders: DataFrame) -> DataFrame:
        """Sync the table with the reviews in ``orders``, writing only changed rows.

        Returns one row per current or deleted order, with an ``action`` of added, removed, rescored
        or kept. If only a review's rating changed, it is updated without rescoring and marked kept.
        """
        changes = materialize(self._changes(sentiment.written_reviews(orders)))
        unscored = changes.filter("action IN ('added', 'rescored')").drop(
            *_MODEL_COLUMNS
        )
        upserts = sentiment.with_text_sentiment(unscored, self._scorer).unionByName(
            changes.filter("action = 'kept'")
        )
        deletes = changes.filter("action = 'removed'")
        self._table.merge(sentiment.with_rating_sentiment(upserts), deletes)

        actions = changes.selectExpr(
            "order_id", "action", "model_stars AS stars_before"
        )
        return (
            self.read()
            .join(actions, "order_id", "full")
            .selectExpr(
                "order_id",
                "coalesce(action, 'kept') AS action",
                "if(action IS NULL, model_stars, stars_before) AS old_model_stars",
                "review_score",
                *_MODEL_COLUMNS,
            )
        )

    def _changes(self, reviews: DataFrame) -> DataFrame:
        """Return added, changed and removed reviews with their previous model predictions."""
        content = f"struct(customer_id, review_score, {COMMENT_COL})"
        existing = self.read().selectExpr(
            "order_id", f"{content} AS old", *_MODEL_COLUMNS
        )
        action = (
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            f" WHEN old.{COMMENT_COL} != new.{COMMENT_COL} THEN 'rescored' ELSE 'kept' END"
        )
        return (
            reviews.selectExpr("order_id", f"{content} AS new")
            .join(existing, "order_id", "full")
            .filter("NOT old <=> new")
            .selectExpr("order_id", f"{action} AS action", "new.*", *_MODEL_COLUMNS)
        )
