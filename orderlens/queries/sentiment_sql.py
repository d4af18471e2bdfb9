"""DuckDB SQL equivalents of the queries in ``sentiment``."""

from orderlens.queries.warehouse_sql import FACT_ORDERS_SQL

TOKENS = r"regexp_extract_all(lower(review_comment_message), '[\p{L}\p{N}_]{2,}')"

# One row per token of each distinct comment, with its 1-based position.
WORDS = f"""(
    SELECT review_comment_message, unnest({TOKENS}) AS word, generate_subscripts({TOKENS}, 1) AS pos
    FROM (SELECT DISTINCT review_comment_message FROM raw_reviews)
)"""

HAS_COMMENT = r"regexp_matches(review_comment_message, '[^\p{Zs}]')"


def sentiment_label_sql(stars_col: str) -> str:
    """Return a SQL expression that maps a star rating to a sentiment label."""
    return (
        f"if({stars_col} > 3, 'positive', if({stars_col} = 3, 'neutral', 'negative'))"
    )


def build_scored_reviews_sql(reviews_sql: str, seen: str = "pos <= 512") -> str:
    """Return a query that adds rating sentiment and lexicon-based scores to reviews.

    ``seen`` is a SQL predicate that selects the tokens to score.
    """
    return f"""
        SELECT r.*, {sentiment_label_sql("review_score")} AS rating_sentiment,
               (3 + greatest(-2, least(2, coalesce(x, 0))))::INT AS model_stars,
               0.5 + abs(model_stars - 3) / 4 AS model_confidence,
               {sentiment_label_sql("model_stars")} AS model_sentiment
        FROM ({reviews_sql}) r LEFT JOIN (
            SELECT review_comment_message, sum(polarity) AS x
            FROM {WORDS} JOIN sentiment_lexicon USING (word) WHERE {seen} GROUP BY ALL
        ) USING (review_comment_message)
    """


WRITTEN_REVIEWS_SQL = f"""
    SELECT order_id, customer_id, review_score, review_comment_message
    FROM ({FACT_ORDERS_SQL}) WHERE {HAS_COMMENT}
"""

SCORE_TEXTS_SQL = f"""
    SELECT review_id, order_id, len({TOKENS})::INT AS n_tokens, n_tokens > 512 AS truncated,
           ['1 star', '2 stars', '3 stars', '4 stars', '5 stars'][model_stars] AS label,
           model_confidence AS score
    FROM ({build_scored_reviews_sql("SELECT * FROM raw_reviews WHERE review_comment_message IS NOT NULL")})
"""

REVIEWS_WITH_SENTIMENT_SQL = build_scored_reviews_sql(WRITTEN_REVIEWS_SQL)

WHOLE_TEXT_SENTIMENT_SQL = build_scored_reviews_sql(WRITTEN_REVIEWS_SQL, seen="true")

NEGATIVE_REVIEWS_SQL = (
    f"SELECT * FROM ({WHOLE_TEXT_SENTIMENT_SQL}) WHERE model_stars < 3"
)

COMPLAINTS = f"SELECT * FROM ({REVIEWS_WITH_SENTIMENT_SQL}) WHERE model_stars < 3"

SENTIMENT_AGREEMENT_SQL = f"""
    SELECT count(*) AS n_reviews,
           count(*) FILTER (rating_sentiment = model_sentiment) AS n_agreeing,
           n_agreeing / nullif(n_reviews, 0) AS agreement,
           printf('%.1f%%', round_even(agreement * 1000, 0) / 10) AS label
    FROM ({REVIEWS_WITH_SENTIMENT_SQL})
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
    SELECT model_sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
           count(*) FILTER (rating_sentiment = 'negative') AS rated_negative,
           count(*) FILTER (rating_sentiment = 'neutral') AS rated_neutral,
           count(*) FILTER (rating_sentiment = 'positive') AS rated_positive
    FROM ({REVIEWS_WITH_SENTIMENT_SQL}) GROUP BY model_sentiment
"""

DIVERGENT_REVIEWS_SQL = f"""
    SELECT order_id,
           CASE WHEN review_score > 3 THEN 'hidden_complaint' ELSE 'hidden_praise' END AS kind,
           review_score, model_stars, review_score - model_stars AS star_gap, model_confidence,
           review_comment_message
    FROM ({REVIEWS_WITH_SENTIMENT_SQL})
    WHERE (review_score > 3 AND model_stars < 3) OR (review_score < 3 AND model_stars > 3)
"""

RULE_BASED_SENTIMENT_SQL = f"""
    WITH words AS (
        SELECT *, word IN ('não', 'nao', 'nem', 'nunca', 'sem', 'nenhum') AS negator,
               0 < count(*) FILTER (negator) OVER (
                   PARTITION BY review_comment_message ORDER BY pos
                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated
        FROM {WORDS}
    ),
    sums AS (
        SELECT order_id, count(polarity) AS n_matches,
               count(polarity) FILTER (negated) AS n_negated,
               coalesce(sum(polarity * CASE WHEN negated THEN -0.74 ELSE 1 END), 0)::DOUBLE AS s
        FROM ({WRITTEN_REVIEWS_SQL}) LEFT JOIN words USING (review_comment_message)
        LEFT JOIN sentiment_lexicon USING (word) GROUP BY order_id
    )
    SELECT order_id, n_matches::INT AS n_matches, n_negated::INT AS n_negated,
           round(s / sqrt(s * s + 15), 4) AS compound,
           CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative'
                ELSE 'neutral' END AS sentiment
    FROM sums
"""
