"""DuckDB SQL equivalents of the ``retention`` queries."""

from orderlens.queries.complaints_sql import COMPLAINT_THEMES_SQL
from orderlens.queries.sentiment_sql import REVIEWS_WITH_SENTIMENT_SQL
from orderlens.queries.warehouse_sql import ORDERS


def build_order_cohorts_sql(key: str) -> str:
    """Return SQL that assigns each order to its buyer's cohort."""
    return f"""(
        SELECT *, min(order_month) OVER (PARTITION BY {key}) AS cohort_month,
               date_diff('month', cohort_month, order_month) AS month_number
        FROM {ORDERS} WHERE {key} IS NOT NULL
    )"""


FIRST_PURCHASE_MONTH_SQL = f"""
    SELECT DISTINCT person AS customer_unique_id, cohort_month FROM {build_order_cohorts_sql("person")}
"""

ORDERS_WITH_COHORT_SQL = f"""
    SELECT order_id, person AS customer_unique_id, cohort_month, order_month, month_number
    FROM {build_order_cohorts_sql("person")}
"""

COHORT_RETENTION_SQL = f"""
    SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers
    FROM {build_order_cohorts_sql("customer_id")} GROUP BY ALL
"""

COHORT_RETENTION_BY_PERSON_SQL = f"""
    SELECT cohort_month, month_number, count(DISTINCT person) AS active_customers, cohort_size,
           count(DISTINCT person) / cohort_size AS retention
    FROM (
        SELECT *, count(DISTINCT person) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM {build_order_cohorts_sql("person")}
    ) GROUP BY cohort_month, month_number, cohort_size
"""

COHORT_REVENUE_SQL = f"""
    SELECT cohort_month, month_number, count(*) AS n_orders,
           coalesce(sum(payment_value), 0) AS revenue, max(so_far) AS cumulative_revenue,
           max(so_far / cohort_size) AS revenue_per_person
    FROM (
        SELECT *, count(DISTINCT person) OVER (PARTITION BY cohort_month) AS cohort_size,
               sum(coalesce(payment_value, 0))
                   OVER (PARTITION BY cohort_month ORDER BY month_number) AS so_far
        FROM {build_order_cohorts_sql("person")} WHERE bought IS NOT NULL
    ) GROUP BY ALL
"""

REPEAT_PURCHASES_SQL = f"""
    WITH placed AS (SELECT * FROM {ORDERS} WHERE bought IS NOT NULL AND person IS NOT NULL)
    SELECT o.order_id, o.person AS customer_unique_id, o.bought AS purchased_at,
           row_number() OVER (PARTITION BY o.person ORDER BY o.bought, o.order_id) AS order_no,
           min(o.order_month) OVER (PARTITION BY o.person) AS cohort_month,
           later.bought AS next_purchase_at,
           CASE WHEN o.bought + INTERVAL 2160 HOUR <= o.snapshot_at
                THEN coalesce(later.bought <= o.bought + INTERVAL 2160 HOUR, false)
           END AS repeat_90d
    FROM placed o ASOF LEFT JOIN (SELECT DISTINCT person, bought FROM placed) later
      ON o.person = later.person AND o.bought < later.bought
"""

# Orders with a complete 90-day observation window, enriched with repeat and sentiment columns.
OBSERVED_ORDERS = f"""(
    SELECT o.*, order_no, repeat_90d, model_sentiment
    FROM ({REPEAT_PURCHASES_SQL}) JOIN {ORDERS} o USING (order_id)
    LEFT JOIN ({REVIEWS_WITH_SENTIMENT_SQL}) USING (order_id)
    WHERE repeat_90d IS NOT NULL
)"""

REPEAT_PURCHASE_SURVIVAL_SQL = f"""
    WITH buyers AS (
        SELECT delivery, next_purchase_at IS NOT NULL AS came_back,
               date_diff('second', bought, coalesce(next_purchase_at, snapshot_at)) // 86400 AS d
        FROM ({REPEAT_PURCHASES_SQL}) JOIN {ORDERS} USING (order_id) WHERE order_no = 1
    ),
    steps AS (
        SELECT e.delivery, e.d AS day, count(*) AS at_risk,
               count(*) FILTER (b.came_back AND b.d = e.d) AS returned
        FROM (SELECT DISTINCT delivery, d FROM buyers WHERE came_back) e
        JOIN buyers b ON b.delivery = e.delivery AND b.d >= e.d GROUP BY ALL
    )
    SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY delivery ORDER BY day)
               AS not_yet_returned
    FROM steps
"""

REPEAT_LOSS_FROM_LATE_DELIVERY_SQL = f"""
    SELECT count(*) AS n_orders, count(*) FILTER (NOT repeat_90d) AS n_lapsed,
           count(*) FILTER (late) AS n_late, count(*) FILTER (late AND repeat_90d) AS late_repeats,
           coalesce(sum(usual_rate) FILTER (late), 0) AS expected_repeats,
           (expected_repeats - late_repeats) / nullif(n_lapsed, 0) AS attributable_share
    FROM (
        SELECT repeat_90d, delivery = 'late' AS late,
               avg(repeat_90d::INT) FILTER (delivery = 'on_time') OVER (PARTITION BY order_month)
                   AS usual_rate
        FROM {OBSERVED_ORDERS} WHERE delivery != 'unknown'
    ) WHERE usual_rate IS NOT NULL
"""

REPEAT_PURCHASE_BY_THEME_SQL = f"""
    WITH observed AS {OBSERVED_ORDERS},
    themes AS (
        SELECT theme, count(*) AS n_orders, count(*) FILTER (repeat_90d) AS n_repeats
        FROM observed JOIN ({COMPLAINT_THEMES_SQL}) USING (order_id) GROUP BY theme
    ),
    rates AS (
        SELECT *, n_repeats / n_orders AS repeat_rate,
               ((SELECT count(*) FROM observed WHERE repeat_90d) - n_repeats)
                   / nullif((SELECT count(*) FROM observed) - n_orders, 0) AS baseline_rate
        FROM themes
    )
    SELECT *, baseline_rate / nullif(repeat_rate, 0) AS times_less_likely FROM rates
"""

REPEAT_PURCHASE_BY_SENTIMENT_SQL = f"""
    SELECT coalesce(model_sentiment, 'none') AS sentiment, delivery, count(*) AS n_orders,
           count(DISTINCT person) AS n_persons, count(*) FILTER (repeat_90d) AS n_repeats,
           avg(repeat_90d::INT) AS repeat_rate
    FROM {OBSERVED_ORDERS} GROUP BY ALL
"""

SYNTHESIS_REPORT_SQL = f"""
    WITH main_themes AS (
        SELECT order_id, first(theme ORDER BY n_hits DESC, theme) AS theme
        FROM ({COMPLAINT_THEMES_SQL}) GROUP BY order_id
    ),
    labelled AS (
        SELECT order_month, repeat_90d, payment_value, coalesce(theme, 'none') AS theme,
               if(delivery = 'late', 'late', exit_stage) AS outcome
        FROM {OBSERVED_ORDERS} LEFT JOIN main_themes USING (order_id)
    ),
    kept AS (
        SELECT *, avg(repeat_90d::INT) FILTER (outcome = 'delivered' AND theme = 'none')
                      OVER (PARTITION BY order_month) AS usual_rate
        FROM labelled QUALIFY usual_rate IS NOT NULL
    )
    SELECT outcome, theme, count(*) AS n_orders, count(*) FILTER (repeat_90d) AS n_repeats,
           coalesce(sum(payment_value), 0) AS payment_value, sum(usual_rate) AS expected_repeats,
           round((expected_repeats - n_repeats)
                 / (SELECT nullif(count(*), 0) FROM kept WHERE NOT repeat_90d), 8)
               AS attributable_share
    FROM kept GROUP BY outcome, theme
"""
