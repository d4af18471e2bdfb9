"""DuckDB SQL equivalents of the ``quality`` queries."""

from orderlens.queries.retention_sql import COHORT_RETENTION_SQL
from orderlens.queries.sentiment_sql import COMPLAINTS, WRITTEN_REVIEWS_SQL
from orderlens.queries.warehouse_sql import ORDERS, parse_timestamp_sql
from orderlens.schemas import ORDER_TIMESTAMP_COLUMNS

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_rows,
           count(DISTINCT t) AS n_versions
    FROM {table} t WHERE {predicate} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """
    for table, key, predicate in (
        ("raw_customers", "customer_id", "true"),
        ("raw_products", "product_id", "true"),
        ("raw_sellers", "seller_id", "true"),
        ("raw_orders", "order_id", "true"),
        ("raw_reviews", "review_id", "true"),
        ("raw_leads", "mql_id", "true"),
        ("raw_deals", "mql_id", "true"),
        ("category_translation", "product_category_name", "true"),
        ("order_updates", "order_id", "change_type = 'insert'"),
    )
)

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, {key} AS key_value, count(*) AS n_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """
    for child, key, parent in (
        ("raw_orders", "customer_id", "raw_customers"),
        ("order_updates", "customer_id", "raw_customers"),
        ("raw_payments", "order_id", "raw_orders"),
        ("raw_reviews", "order_id", "raw_orders"),
        ("raw_order_items", "order_id", "raw_orders"),
        ("raw_order_items", "product_id", "raw_products"),
        ("raw_order_items", "seller_id", "raw_sellers"),
        ("raw_deals", "seller_id", "raw_sellers"),
        ("raw_deals", "mql_id", "raw_leads"),
    )
)

TIME_TEXT_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) FILTER (raw IS NULL) AS n_null,
           count(raw) FILTER (t IS NULL) AS n_invalid, count(t) AS n_valid,
           min(t) AS earliest, max(t) AS latest
    FROM (SELECT {column} AS raw, {parse_timestamp_sql(column)} AS t FROM raw_orders)
    """ for column in ORDER_TIMESTAMP_COLUMNS)

MILESTONE_ANOMALIES_SQL = f"""
    WITH stages AS (
        SELECT order_id, unnest([1, 2, 3, 4]) AS stage_no,
               unnest(['purchased', 'approved', 'shipped', 'delivered']) AS stage,
               unnest([bought, approved_at, shipped_at, arrived]) AS t
        FROM {ORDERS}
    )
    SELECT order_id, a.stage, if(a.t IS NULL, 'skipped', 'out_of_order') AS anomaly,
           max(date_diff('second', a.t, b.t)) AS seconds_early
    FROM stages a JOIN stages b USING (order_id)
    WHERE (b.stage_no < a.stage_no AND b.t > a.t)
       OR (b.stage_no > a.stage_no AND b.t IS NOT NULL AND a.t IS NULL)
    GROUP BY ALL
"""

_DELIVERED_RATED_ORDERS = (
    f"{ORDERS} WHERE arrived IS NOT NULL AND review_score IS NOT NULL"
)

ANALYSIS_ROW_COUNTS_SQL = f"""
    SELECT 'orders' AS name, count(*) AS n FROM {ORDERS}
    UNION ALL SELECT 'dated_orders', count(bought) FROM {ORDERS}
    UNION ALL SELECT 'delivered_reviewed_orders', count(*) FROM {_DELIVERED_RATED_ORDERS}
    UNION ALL SELECT 'delivery_in_range', count(*) FROM {_DELIVERED_RATED_ORDERS} AND days BETWEEN 0 AND 60
    UNION ALL SELECT 'cohort_rows', count(*) FROM ({COHORT_RETENTION_SQL})
    UNION ALL SELECT 'written_reviews', count(*) FROM ({WRITTEN_REVIEWS_SQL})
    UNION ALL SELECT 'negative_reviews', count(*) FROM ({COMPLAINTS})
"""
