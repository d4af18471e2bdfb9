"""DuckDB SQL equivalents of the ``leads`` queries."""

from orderlens.queries.funnel_sql import exact_quantile_sql
from orderlens.queries.warehouse_sql import FACT_MARKETING_FUNNEL_SQL, ORDERS

_LEADS = f"""(
    SELECT *, date_diff('day', first_contact_date, won_date) AS days
    FROM ({FACT_MARKETING_FUNNEL_SQL})
    QUALIFY 1 = row_number() OVER (PARTITION BY mql_id ORDER BY won_date NULLS LAST)
)"""

LEAD_CONVERSION_BY_ORIGIN_SQL = f"""
    SELECT origin, count(*) AS n_leads, count(won_date) AS n_won, n_won / n_leads AS conversion,
           avg(days) FILTER (days >= 0) AS mean_days_to_win
    FROM {_LEADS} GROUP BY origin
"""

LEAD_TIME_TO_CONVERT_SQL = f"""
    SELECT business_segment, lead_type, count(*) AS n_deals, avg(days) AS mean_days,
           {exact_quantile_sql("days", 50)} AS median_days, {exact_quantile_sql("days", 90)} AS p90_days
    FROM (
        SELECT DISTINCT *, date_diff('day', first_contact_date, won_date) AS days
        FROM ({FACT_MARKETING_FUNNEL_SQL})
    ) WHERE days >= 0 GROUP BY business_segment, lead_type
"""

LEAD_COHORT_CONVERSION_SQL = f"""
    WITH leads AS (
        SELECT date_trunc('month', first_contact_date)::DATE AS cohort_month,
               CASE WHEN days >= 0 THEN date_diff('month', cohort_month, won_date) END AS won_in
        FROM {_LEADS} WHERE first_contact_date IS NOT NULL
    ),
    cells AS (
        SELECT cohort_month, won_in AS month_number FROM leads WHERE won_in IS NOT NULL
        UNION SELECT cohort_month, 0 FROM leads
    )
    SELECT cohort_month, month_number, count(*) AS n_leads,
           count(*) FILTER (won_in = month_number) AS n_won,
           count(*) FILTER (won_in <= month_number) / count(*) AS cumulative_conversion
    FROM cells JOIN leads USING (cohort_month) GROUP BY cohort_month, month_number
"""

TOP_LANDING_PAGES_SQL = f"""
    SELECT origin,
           row_number() OVER (
               PARTITION BY origin ORDER BY n_won DESC, n_leads, landing_page_id)::INT AS rank,
           landing_page_id, n_leads, n_won, n_won / n_leads AS conversion
    FROM (
        SELECT origin, landing_page_id, count(*) AS n_leads, count(won_date) AS n_won
        FROM {_LEADS} WHERE landing_page_id IS NOT NULL GROUP BY ALL
    ) QUALIFY rank <= 5
"""

LEAD_TO_REPEAT_FUNNEL_SQL = f"""
    WITH sold AS (
        SELECT DISTINCT mql_id, order_id, person, bought, arrived
        FROM ({FACT_MARKETING_FUNNEL_SQL}) JOIN raw_order_items USING (seller_id)
        JOIN {ORDERS} USING (order_id) WHERE bought >= won_date
    ),
    repeated AS (
        SELECT mql_id FROM sold WHERE person IS NOT NULL GROUP BY mql_id, person
        HAVING min(bought) FILTER (arrived IS NOT NULL) < max(bought)
    )
    SELECT origin, count(*) AS n_leads, count(won_date) AS n_won,
           count(*) FILTER (mql_id IN (SELECT mql_id FROM sold)) AS n_with_order,
           count(*) FILTER (mql_id IN (SELECT mql_id FROM sold WHERE arrived IS NOT NULL))
               AS n_with_delivery,
           count(*) FILTER (mql_id IN (SELECT mql_id FROM repeated)) AS n_with_repeat
    FROM {_LEADS} GROUP BY origin
"""
