"""A sentiment model trained on review comments, using star ratings as weak labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import union_with_label, with_column_evaluated_once
from orderlens.functions.labels import star_label
from orderlens.functions.text import tokens, word_bigrams
from orderlens.operators import sentiment
from orderlens.operators.scorers import Lexicon, LexiconScorer
from orderlens.schemas import COMMENT_COL, PURCHASED
from orderlens.sources.scratch import materialize

_INTERMEDIATE_COLUMNS = (
    "terms",
    "features",
    "rawPrediction",
    "probability",
    "prediction",
    "stars",
)


@dataclass(frozen=True)
class StarModel:
    """Naive Bayes on the unigrams and bigrams of full comments. Implements the scorer interface.

    ``pipeline`` is a standard MLlib model and can be saved and loaded as usual.
    """

    pipeline: PipelineModel

    @classmethod
    def fit(cls, reviews: DataFrame, n_features: int = 1 << 16) -> "StarModel | None":
        """Train in a single pass on comments rated 1 to 5. Return None if there are none."""
        rated = reviews.filter(
            f"review_score BETWEEN 1 AND 5 AND {COMMENT_COL} IS NOT NULL"
        )
        labels = sorted(
            str(score) for (score,) in rated.select("review_score").distinct().collect()
        )
        if not labels:
            return None
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=n_features,
                binary=True,
            ),
            NaiveBayes(labelCol="review_score", smoothing=0.1),
            # The classifier predicts an index into the scores seen during training.
            IndexToString(inputCol="prediction", outputCol="stars", labels=labels),
        ]
        return cls(Pipeline(stages=stages).fit(_with_terms(rated, COMMENT_COL)))

    def __call__(self, rows: DataFrame, text: str) -> DataFrame:
        has_text = F.isnotnull(text)
        output_columns = {
            "label": F.when(has_text, star_label("stars")),
            "score": F.when(has_text, F.array_max(vector_to_array("probability"))),
        }
        predictions = self.pipeline.transform(_with_terms(rows, text))
        return predictions.withColumns(output_columns).drop(*_INTERMEDIATE_COLUMNS)


@dataclass(frozen=True)
class TrainingResult:
    """The trained model (None without training data) and its predictions for all rated reviews."""

    model: StarModel | None
    predictions: DataFrame

    def held_out_agreement(self, groups: Sequence[str] = ()) -> DataFrame:
        """Compute agreement between predictions and ratings on the held-out reviews."""
        return sentiment.agreement(self._held_out(), *groups)

    def against_baselines(self, lexicon: Lexicon) -> DataFrame:
        """Compute held-out agreement per ``scorer`` to check whether training is worth its cost."""
        label_cols = ("rating_sentiment", "model_sentiment")
        comments = self._held_out().select(COMMENT_COL, "rating_sentiment")
        rule_predictions = sentiment.with_rule_sentiment(comments, lexicon)
        scored = {
            "word_list": sentiment.with_text_sentiment(
                comments, LexiconScorer(lexicon, None)
            ),
            "rules": rule_predictions.withColumnRenamed("sentiment", "model_sentiment"),
            "learned": self._held_out(),
        }
        combined = union_with_label(
            {name: df.select(*label_cols) for name, df in scored.items()}, "scorer"
        )
        return sentiment.agreement(combined, "scorer")

    def _held_out(self) -> DataFrame:
        return sentiment.with_rating_sentiment(self.predictions.filter("held_out"))


def train_and_predict(orders: DataFrame, held_out_from: date) -> TrainingResult:
    """Train on undated orders and those before ``held_out_from``, then score all rated reviews."""
    reviews = materialize(
        sentiment.written_reviews(orders, PURCHASED)
        .filter("review_score BETWEEN 1 AND 5")
        .selectExpr(
            "order_id",
            "review_score",
            COMMENT_COL,
            f"(date({PURCHASED}) >= DATE '{held_out_from}') IS TRUE AS held_out",
        )
    )
    model = StarModel.fit(reviews.filter("NOT held_out"))
    return TrainingResult(
        model, sentiment.with_text_sentiment(reviews, model or _with_null_prediction)
    )


def _with_terms(rows: DataFrame, text: str) -> DataFrame:
    tokenized = with_column_evaluated_once(
        rows, "terms", tokens(F.coalesce(text, F.lit("")))
    )
    return tokenized.withColumn("terms", F.concat("terms", word_bigrams("terms")))


def _with_null_prediction(rows: DataFrame, text: str) -> DataFrame:
    return rows.selectExpr("*", "string(NULL) AS label", "double(NULL) AS score")
