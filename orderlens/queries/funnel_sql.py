"""DuckDB SQL equivalents of the ``funnel`` queries."""

from orderlens.queries.retention_sql import COHORT_RETENTION_SQL
from orderlens.queries.sentiment_sql import REVIEWS_WITH_SENTIMENT_SQL
from orderlens.queries.warehouse_sql import DIM_PRODUCT_SQL, ORDERS

_STAGE_COUNTS = """
    count(*) AS purchased, count(approved_at) AS approved, count(shipped_at) AS shipped,
    count(arrived) AS delivered, count(review_score) AS reviewed
"""


def exact_quantile_sql(expr: str, percentile: int) -> str:
    """Return SQL for the exact nearest-rank percentile of ``expr``, ignoring nulls."""
    return f"list_sort(list({expr}))[(count({expr}) * {percentile} + 99) // 100]"


FUNNEL_STAGE_COUNTS_SQL = f"SELECT {_STAGE_COUNTS} FROM {ORDERS}"

FUNNEL_LONG_SQL = f"""
    SELECT unnest([1, 2, 3, 4, 5]) AS stage_no,
           unnest(['purchased', 'approved', 'shipped', 'delivered', 'reviewed']) AS stage,
           unnest([purchased, approved, shipped, delivered, reviewed]) AS n_orders
    FROM ({FUNNEL_STAGE_COUNTS_SQL})
"""

FUNNEL_DROP_OFF_SQL = f"""
    WITH losses AS (
        SELECT *, CASE WHEN stage_no = 1 THEN 0 ELSE round_even(
                   (1 - n_orders / nullif(lag(n_orders) OVER (ORDER BY stage_no), 0)) * 100 * 10, 0
               ) / 10 END AS drop_off_pct
        FROM ({FUNNEL_LONG_SQL})
    )
    SELECT *, format('{{:,}}', n_orders) || CASE
                  WHEN stage_no = 1 OR drop_off_pct IS NULL THEN ''
                  WHEN drop_off_pct > 0 THEN printf(' (-%.1f%%)', drop_off_pct)
                  ELSE printf(' (+%.1f%%)', abs(drop_off_pct)) END AS label
    FROM losses
"""

FUNNEL_BY_STATE_MONTH_SQL = f"""
    SELECT customer_state, order_month, {_STAGE_COUNTS}, count(arrived) / count(*) AS delivered_rate
    FROM {ORDERS} GROUP BY ALL
"""

FUNNEL_EXIT_STAGES_SQL = f"""
    SELECT exit_stage, order_status, count(*) AS n_orders,
           count(*) / (SELECT count(*) FROM raw_orders) AS share,
           coalesce(sum(payment_value), 0) AS payment_value, avg(review_score) AS mean_review_score
    FROM {ORDERS} GROUP BY exit_stage, order_status
"""

STAGE_DURATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{step}' AS step, count(kept) AS n_orders, count(*) FILTER (s < 0) AS n_negative,
           avg(kept) AS mean_seconds, {exact_quantile_sql("kept", 50)} AS median_seconds,
           {exact_quantile_sql("kept", 90)} AS p90_seconds
    FROM (
        SELECT date_diff('second', {start}, {end}) AS s, CASE WHEN s >= 0 THEN s END AS kept
        FROM {ORDERS}
    )
    """
    for step, start, end in (
        ("approval", "bought", "approved_at"),
        ("handling", "approved_at", "shipped_at"),
        ("transit", "shipped_at", "arrived"),
        ("total", "bought", "arrived"),
    )
)

OPEN_ORDER_BACKLOG_SQL = f"""
    WITH live AS (
        SELECT bought::DATE AS b, arrived::DATE AS a, promised::DATE AS p FROM {ORDERS}
        WHERE bought IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    ),
    days AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 DAY))::DATE AS d FROM live)
    SELECT d AS day, count(*) FILTER (b = d) AS purchased,
           count(*) FILTER (a IS NULL OR a > d) AS open_orders,
           count(*) FILTER ((a IS NULL OR a > d) AND p < d) AS overdue_orders
    FROM days JOIN live ON b <= d GROUP BY d
"""

DELIVERED_REVIEWED_ORDERS_SQL = f"""
    SELECT order_id, review_score, days AS delivery_days FROM {ORDERS}
    WHERE review_score IS NOT NULL AND arrived IS NOT NULL
"""

DELIVERY_IN_RANGE_SQL = f"{DELIVERED_REVIEWED_ORDERS_SQL} AND days BETWEEN 0 AND 60"

DELIVERY_DAYS_BY_REVIEW_SCORE_SQL = f"""
    SELECT review_score, round_even(avg(delivery_days) * 10, 0) / 10 AS delivery_days
    FROM ({DELIVERY_IN_RANGE_SQL}) GROUP BY review_score
"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""
    SELECT date_diff('day', promised::DATE, arrived::DATE) AS days_late, count(*) AS n_orders,
           avg(review_score) AS mean_review_score, avg((review_score < 3)::INT) AS negative_share
    FROM {ORDERS} WHERE delivery != 'unknown' AND review_score IS NOT NULL GROUP BY ALL
"""

SELLER_SCORECARD_SQL = f"""
    WITH sales AS (
        SELECT seller_id, order_id, count(*) AS n_items,
               sum(CASE WHEN NOT isnan(price) THEN price ELSE 0 END) AS revenue
        FROM (SELECT DISTINCT * FROM raw_order_items) WHERE seller_id IS NOT NULL GROUP BY ALL
    )
    SELECT seller_id, sum(n_items)::BIGINT AS n_items, sum(revenue) AS revenue,
           count(*) AS n_orders, count(arrived) AS delivered,
           count(*) FILTER (delivery = 'late') AS late,
           {exact_quantile_sql("CASE WHEN days BETWEEN 0 AND 60 THEN days END", 50)}
               AS median_delivery_days,
           avg(review_score) AS mean_review_score
    FROM sales JOIN {ORDERS} USING (order_id) GROUP BY seller_id
"""

CATEGORY_SCORECARD_SQL = f"""
    WITH categories AS (
        SELECT product_id, min(product_category) AS product_category
        FROM ({DIM_PRODUCT_SQL}) GROUP BY product_id
    ),
    ordered AS (
        SELECT DISTINCT order_id, product_category
        FROM raw_order_items LEFT JOIN categories USING (product_id)
    )
    SELECT product_category, count(*) AS n_orders, count(arrived) AS delivered,
           avg(o.review_score) AS mean_review_score, count(model_sentiment) AS written_reviews,
           avg((model_sentiment = 'negative')::INT) AS negative_share
    FROM ordered JOIN {ORDERS} o USING (order_id)
    LEFT JOIN ({REVIEWS_WITH_SENTIMENT_SQL}) USING (order_id)
    GROUP BY product_category
"""

FUNNEL_REPORT_SQL = f"""
    SELECT 'cohort' AS report, cohort_month::VARCHAR AS item, month_number,
           active_customers::DOUBLE AS value
    FROM ({COHORT_RETENTION_SQL})
    UNION ALL SELECT 'stage_count', stage, NULL, n_orders FROM ({FUNNEL_LONG_SQL})
    UNION ALL SELECT 'drop_off', stage, NULL, drop_off_pct FROM ({FUNNEL_DROP_OFF_SQL})
    UNION ALL SELECT 'delivery_days', review_score::VARCHAR, NULL, delivery_days
    FROM ({DELIVERY_DAYS_BY_REVIEW_SCORE_SQL})
"""
