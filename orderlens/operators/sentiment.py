"""Review sentiment, derived from comment text and from star ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    aliased_exprs,
    to_sql_literals,
    with_column_evaluated_once,
)
from orderlens.functions.labels import (
    SENTIMENTS,
    sentiment_from_stars,
    parse_star_label,
)
from orderlens.functions.numbers import format_percent
from orderlens.functions.text import has_text, tokens
from orderlens.operators.scorers import MODEL_WINDOW, Lexicon, Scorer
from orderlens.schemas import COMMENT_COL

# Portuguese negation words, which invert the polarity of the next few tokens.
NEGATORS = ("não", "nao", "nem", "nunca", "sem", "nenhum")
# VADER constants (Hutto and Gilbert, 2014): the negation scope in tokens, the multiplier for
# negated polarities, the normalisation constant, and the half-width of the neutral band.
NEGATION_WINDOW = 3
NEGATION_FACTOR = -0.74
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05


def written_reviews(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to orders with a non-blank review comment."""
    columns = ("order_id", "customer_id", "review_score", COMMENT_COL, *extra_cols)
    return orders.filter(has_text(COMMENT_COL)).selectExpr(*columns)


def score_texts(
    reviews: DataFrame, scorer: Scorer, context_length: int = MODEL_WINDOW
) -> DataFrame:
    """Score every non-null comment and flag those longer than ``context_length`` tokens."""
    comments = reviews.filter(f"{COMMENT_COL} IS NOT NULL")
    with_token_counts = comments.withColumn("n_tokens", F.size(tokens(COMMENT_COL)))
    return scorer(with_token_counts, COMMENT_COL).selectExpr(
        "review_id",
        "order_id",
        "n_tokens",
        f"n_tokens > {context_length} AS truncated",
        "label",
        "score",
    )


def with_text_sentiment(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``model_stars``, ``model_confidence`` and ``model_sentiment`` from each row's comment.

    Rows with a null or blank comment are kept with null outputs, so no join back is needed.
    """
    scorer_input = df.withColumn(
        "written_text", F.when(has_text(COMMENT_COL), F.col(COMMENT_COL))
    )
    return (
        scorer(scorer_input, "written_text")
        .withColumns(
            {
                "model_stars": parse_star_label("label"),
                "model_confidence": F.col("score"),
            }
        )
        .withColumn(
            "model_sentiment",
            F.when(F.isnotnull("label"), sentiment_from_stars("model_stars")),
        )
        .drop("written_text", "label", "score")
    )


def with_rating_sentiment(df: DataFrame) -> DataFrame:
    """Add ``rating_sentiment`` from each row's star rating."""
    return df.withColumn("rating_sentiment", sentiment_from_stars("review_score"))


def score_reviews(orders: DataFrame, scorer: Scorer, *extra_cols: str) -> DataFrame:
    """Label each written review with both its rating sentiment and its text sentiment."""
    reviews = with_rating_sentiment(written_reviews(orders, *extra_cols))
    return with_text_sentiment(reviews, scorer)


def negative_reviews(scored: DataFrame) -> DataFrame:
    """Filter to reviews with negative text sentiment, regardless of rating."""
    return scored.filter("model_sentiment = 'negative'")


def agreement(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the agreement rate of text and rating sentiment, overall or by ``group_cols``."""
    n_agreeing = "count_if(rating_sentiment = model_sentiment)"
    metrics = aliased_exprs(
        n_reviews="count(*)",
        n_agreeing=n_agreeing,
        agreement=f"try_divide({n_agreeing}, count(*))",
    )
    totals = scored.groupBy(*group_cols).agg(*metrics)
    return totals.withColumn("label", format_percent(F.col("agreement")))


def count_by_sentiment(scored: DataFrame) -> DataFrame:
    """Count reviews per text sentiment, broken down by rating sentiment."""
    rating_counts = {
        f"rated_{label}": f"count_if(rating_sentiment = '{label}')"
        for label in SENTIMENTS
    }
    return (
        scored.groupBy("model_sentiment")
        .agg(*aliased_exprs(n="count(*)", **rating_counts))
        .selectExpr(
            "model_sentiment", "n", "n / sum(n) OVER () AS share", *rating_counts
        )
    )


def divergent_reviews(scored: DataFrame) -> DataFrame:
    """Return the rated reviews whose text sentiment is the opposite of their rating sentiment."""
    return scored.filter(
        "review_score IS NOT NULL AND rating_sentiment != model_sentiment"
        " AND 'neutral' NOT IN (rating_sentiment, model_sentiment)"
    ).selectExpr(
        "order_id",
        "if(model_sentiment = 'negative', 'hidden_complaint', 'hidden_praise') AS kind",
        "review_score",
        "model_stars",
        "review_score - model_stars AS star_gap",
        "model_confidence",
        COMMENT_COL,
    )


def with_rule_sentiment(
    reviews: DataFrame, lexicon: Lexicon, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Add a ``compound`` score in [-1, 1] and its ``sentiment``, computed from the full comment.

    ``n_matches`` counts lexicon matches; ``n_negated`` counts those inverted by a preceding negator.
    """
    tokenized = with_column_evaluated_once(reviews, "words", tokens(COMMENT_COL))
    preceding_words = f"slice(words, greatest(i - {NEGATION_WINDOW}, 0) + 1, least(i, {NEGATION_WINDOW}))"
    is_negated = (
        f"arrays_overlap({preceding_words}, array({to_sql_literals(negators)}))"
    )
    matches = F.expr(
        "filter(transform(polarities, (polarity, i) ->"
        f" if(polarity IS NULL, NULL, named_struct('polarity', polarity, 'negated', {is_negated}))),"
        " m -> m IS NOT NULL)"
    )
    adjusted_polarity = f"m.polarity * if(m.negated, {NEGATION_FACTOR}d, 1d)"
    return (
        with_column_evaluated_once(
            lexicon.with_polarities(tokenized, "words"), "matches", matches
        )
        .withColumn(
            "s", F.expr(f"aggregate(matches, 0d, (s, m) -> s + {adjusted_polarity})")
        )
        .selectExpr(
            *reviews.columns,
            "size(matches) AS n_matches",
            "size(filter(matches, m -> m.negated)) AS n_negated",
            f"round(s / sqrt(s * s + {NORMALIZATION_ALPHA}), 4) AS compound",
            f"CASE WHEN compound >= {NEUTRAL_THRESHOLD}d THEN 'positive'"
            f" WHEN compound <= -{NEUTRAL_THRESHOLD}d THEN 'negative' ELSE 'neutral' END AS sentiment",
        )
    )
