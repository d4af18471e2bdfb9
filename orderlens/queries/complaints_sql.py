"""DuckDB reference SQL for the ``complaints`` queries."""

from orderlens.operators.themes import THEME_KEYWORDS
from orderlens.queries.sentiment_sql import (
    COMPLAINTS,
    REVIEWS_WITH_SENTIMENT_SQL,
    WORDS,
)
from orderlens.queries.warehouse_sql import ORDERS

_KEYWORDS = ", ".join(
    f"('{theme}', '{word}')"
    for theme, words in THEME_KEYWORDS.items()
    for word in words
)


def build_themes_sql(reviews: str) -> str:
    """Return SQL that lists the themes of each review."""
    return f"""
        SELECT order_id, coalesce(theme, 'other') AS theme, coalesce(n_hits, 0)::INT AS n_hits
        FROM ({reviews}) LEFT JOIN (
            SELECT review_comment_message, theme, count(*) AS n_hits
            FROM {WORDS} JOIN (VALUES {_KEYWORDS}) keywords(theme, word) USING (word) GROUP BY ALL
        ) USING (review_comment_message)
    """


COMPLAINT_THEMES_SQL = build_themes_sql(COMPLAINTS)

THEME_TOP_TERMS_SQL = f"""
    WITH counts AS (
        SELECT theme, word AS term, count(*) AS n
        FROM ({COMPLAINT_THEMES_SQL}) JOIN ({COMPLAINTS}) USING (order_id)
        JOIN {WORDS} USING (review_comment_message) GROUP BY ALL
    ),
    weights AS (
        SELECT *, n * ln(1 + (SELECT sum(n) / count(DISTINCT theme) FROM counts)
                             / sum(n) OVER (PARTITION BY term)) AS weight
        FROM counts
    )
    SELECT theme, row_number() OVER (PARTITION BY theme ORDER BY weight DESC, term)::INT AS rank,
           term, n, weight
    FROM weights QUALIFY rank <= 10
"""

COMPLAINT_PHRASES_SQL = f"""
    WITH phrases AS (
        SELECT DISTINCT review_comment_message,
               word || ' ' || lead(word) OVER (PARTITION BY review_comment_message ORDER BY pos)
                   AS phrase
        FROM {WORDS}
    ),
    counts AS (
        SELECT phrase, count(*) FILTER (model_stars < 3) AS n_negative,
               count(*) FILTER (model_stars >= 3) AS n_other, n_negative - n_other AS excess
        FROM ({REVIEWS_WITH_SENTIMENT_SQL}) JOIN phrases USING (review_comment_message)
        WHERE phrase IS NOT NULL GROUP BY phrase
    )
    SELECT row_number() OVER (ORDER BY excess DESC, phrase)::INT AS rank, *
    FROM counts WHERE excess > 0 QUALIFY rank <= 100
"""

COMPLAINT_THEME_TREND_SQL = f"""
    WITH themes AS ({COMPLAINT_THEMES_SQL}),
    reviews AS (
        SELECT order_id, order_month
        FROM ({REVIEWS_WITH_SENTIMENT_SQL}) JOIN {ORDERS} USING (order_id)
        WHERE order_month IS NOT NULL
    ),
    grid AS (
        SELECT order_month, unnest((SELECT list(DISTINCT theme) FROM themes)) AS theme,
               written_reviews
        FROM (SELECT order_month, count(*) AS written_reviews FROM reviews GROUP BY ALL)
    ),
    cells AS (
        SELECT grid.*, coalesce(n, 0) AS n_complaints, n_complaints / written_reviews AS share
        FROM grid LEFT JOIN (
            SELECT order_month, theme, count(*) AS n FROM reviews JOIN themes USING (order_id)
            GROUP BY ALL
        ) USING (order_month, theme)
    )
    SELECT cells.*, earlier.share AS previous_share
    FROM cells LEFT JOIN cells earlier
      ON earlier.theme = cells.theme AND earlier.order_month + INTERVAL 1 MONTH = cells.order_month
"""

COMPLAINTS_BY_FUNNEL_EXIT_SQL = f"""
    WITH themes AS ({COMPLAINT_THEMES_SQL}),
    stages AS (
        SELECT exit_stage, count(*) AS stage_orders,
               count(*) FILTER (order_id IN (SELECT order_id FROM themes)) AS stage_negative
        FROM {ORDERS} GROUP BY exit_stage
    )
    SELECT exit_stage, theme, stage_orders, stage_negative, count(*) AS n_complaints,
           count(*) / stage_negative AS share, coalesce(sum(payment_value), 0) AS payment_value
    FROM {ORDERS} JOIN themes USING (order_id) JOIN stages USING (exit_stage)
    GROUP BY exit_stage, theme, stage_orders, stage_negative
"""
