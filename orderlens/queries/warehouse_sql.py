"""DuckDB SQL equivalents of the queries in ``warehouse``."""

from orderlens.schemas import ORDER_TIMESTAMP_COLUMNS


def parse_timestamp_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?"
    well_formed = f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    return f"try_cast(CASE WHEN {well_formed} THEN {column} END AS TIMESTAMP)"


PARSED_TIMES = ", ".join(
    f"{parse_timestamp_sql(name)} AS {name}" for name in ORDER_TIMESTAMP_COLUMNS
)

PARSE_TIMESTAMPS_SQL = f"SELECT * REPLACE ({PARSED_TIMES}) FROM raw_orders"

PAYMENT_TOTALS_SQL = """
    SELECT order_id, count(*) AS n_payments,
           sum(CASE WHEN NOT isnan(payment_value) THEN payment_value ELSE 0 END) AS payment_value
    FROM raw_payments WHERE order_id IS NOT NULL GROUP BY order_id
"""

LATEST_REVIEW_SQL = """
    SELECT order_id, review_id, review_score, review_comment_message, review_creation_date,
           count(*) OVER (PARTITION BY order_id) AS n_reviews
    FROM raw_reviews WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY review_creation_date DESC NULLS FIRST, review_id DESC NULLS LAST,
                 review_score DESC NULLS LAST, review_comment_message DESC NULLS LAST)
"""

FACT_ORDERS_SQL = f"""
    SELECT o.*, payment_value, review_score, review_comment_message
    FROM ({PARSE_TIMESTAMPS_SQL}) o
    LEFT JOIN ({PAYMENT_TOTALS_SQL}) USING (order_id)
    LEFT JOIN ({LATEST_REVIEW_SQL}) USING (order_id)
"""

FACT_ORDER_ITEMS_SQL = f"""
    SELECT order_id, order_item_id, product_id, seller_id,
           order_purchase_timestamp::DATE AS date_key,
           nullif(price, 'NaN') AS price, nullif(freight_value, 'NaN') AS freight_value,
           payment_value * if(sum(weight) OVER cart > 0, weight / sum(weight) OVER cart,
                              1 / count(*) OVER cart) AS payment_value
    FROM (
        SELECT *, if(isfinite(price) AND price > 0, price, 0)
                  + if(isfinite(freight_value) AND freight_value > 0, freight_value, 0) AS weight
        FROM (SELECT DISTINCT * FROM raw_order_items)
    ) JOIN ({FACT_ORDERS_SQL}) USING (order_id)
    WINDOW cart AS (PARTITION BY order_id)
"""

ORDERS_WITH_PAYMENTS_SQL = f"""
    SELECT * EXCLUDE (review_score, review_comment_message) FROM ({FACT_ORDERS_SQL})
"""

ORDERS_WITH_REVIEWS_SQL = f"SELECT * EXCLUDE (payment_value) FROM ({FACT_ORDERS_SQL})"

# The order fact table with short aliases and the derived per-order columns used by other queries.
ORDERS = f"""(
    SELECT f.*, person, customer_state,
           order_purchase_timestamp AS bought, order_approved_at AS approved_at,
           order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS arrived,
           order_estimated_delivery_date AS promised,
           date_trunc('month', bought)::DATE AS order_month,
           date_diff('day', bought::DATE, arrived::DATE) AS days,
           CASE WHEN arrived IS NULL OR promised IS NULL THEN 'unknown'
                WHEN arrived::DATE > promised::DATE THEN 'late' ELSE 'on_time' END AS delivery,
           CASE WHEN arrived IS NOT NULL THEN 'delivered' WHEN shipped_at IS NOT NULL THEN 'shipped'
                WHEN approved_at IS NOT NULL THEN 'approved' ELSE 'purchased' END AS exit_stage,
           max(order_purchase_timestamp) OVER () AS snapshot_at
    FROM ({FACT_ORDERS_SQL}) f
    LEFT JOIN (
        SELECT customer_id, min(customer_unique_id) AS person, min(customer_state) AS customer_state
        FROM raw_customers GROUP BY customer_id
    ) USING (customer_id)
)"""

DIM_CUSTOMER_SQL = """
    SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state
    FROM raw_customers
"""

DIM_SELLER_SQL = "SELECT DISTINCT seller_id, seller_city, seller_state FROM raw_sellers"

TRANSLATE_CATEGORIES_SQL = """
    SELECT p.*, product_category_name_english AS product_category
    FROM raw_products p LEFT JOIN category_translation t
      ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
"""

DIM_PRODUCT_SQL = f"""
    SELECT DISTINCT product_id, product_category,
           CASE WHEN NOT isnan(product_weight_g) THEN product_weight_g END AS product_weight_g,
           product_photos_qty
    FROM ({TRANSLATE_CATEGORIES_SQL})
"""

DIM_DATE_SQL = f"""
    WITH times AS (SELECT unnest([{", ".join(ORDER_TIMESTAMP_COLUMNS)}])::DATE AS d FROM {ORDERS}),
    days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM times)
    SELECT d AS date_key, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day,
           dayname(d) AS weekday
    FROM days
"""

FACT_MARKETING_FUNNEL_SQL = f"""
    SELECT mql_id, {parse_timestamp_sql("first_contact_date")}::DATE AS first_contact_date, landing_page_id,
           origin, seller_id, {parse_timestamp_sql("won_date")}::DATE AS won_date, business_segment, lead_type
    FROM raw_leads LEFT JOIN raw_deals USING (mql_id)
"""

ORDER_FUNNEL_STAGES_SQL = f"""
    SELECT order_id, customer_id, bought AS stage_1_purchased, approved_at AS stage_2_approved,
           shipped_at AS stage_3_shipped, arrived AS stage_4_delivered,
           (review_score IS NOT NULL)::INT AS stage_5_reviewed, review_score, review_comment_message
    FROM {ORDERS}
"""

SQL_OVER_WAREHOUSE_SQL = f"""
    SELECT customer_state, order_status, count(*) AS n_orders,
           coalesce(sum(payment_value), 0) AS revenue, avg(review_score) AS mean_review_score
    FROM ({FACT_ORDERS_SQL}) LEFT JOIN ({DIM_CUSTOMER_SQL}) USING (customer_id)
    GROUP BY ALL
"""

_UNKNOWN_CUSTOMER = "(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers))"

APPEND_ORDER_EXPORTS_SQL = f"""
    WITH RECURSIVE batches AS (
        SELECT row_number() OVER (ORDER BY export_date) AS batch_no, export_date,
               count(*) AS offered_rows, count(*) - count(order_id) AS null_keys,
               count(DISTINCT order_id) FILTER (copies > 1) AS repeated_keys,
               count(*) FILTER (is_unknown) AS unknown_customers,
               list_distinct(list(order_id)) AS ids
        FROM (
            SELECT *, {_UNKNOWN_CUSTOMER} AS is_unknown,
                   count(*) OVER (PARTITION BY export_date, order_id) AS copies
            FROM order_updates WHERE change_type = 'insert'
        ) GROUP BY export_date
    ),
    steps(batch_no, stored_keys, accepted, stored_ids) AS (
        SELECT 0::BIGINT, 0::BIGINT, false, coalesce(list(order_id), []) FROM raw_orders
        UNION ALL
        SELECT b.batch_no, len(list_intersect(b.ids, s.stored_ids)) AS clashes,
               null_keys + repeated_keys + unknown_customers + clashes = 0 AS faultless,
               CASE WHEN faultless THEN s.stored_ids || b.ids ELSE s.stored_ids END
        FROM steps s JOIN batches b ON b.batch_no = s.batch_no + 1
    )
    SELECT export_date, offered_rows, null_keys, repeated_keys, stored_keys, unknown_customers,
           accepted, len(stored_ids) AS rows_after
    FROM batches JOIN steps USING (batch_no)
"""

UPSERT_ORDER_UPDATES_SQL = f"""
    WITH winners AS (
        SELECT * EXCLUDE (export_date, changed_at, change_type) FROM order_updates
        WHERE order_id IS NOT NULL AND NOT {_UNKNOWN_CUSTOMER}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY order_id ORDER BY update_id DESC, export_date DESC)
    ),
    merged AS (
        SELECT * FROM raw_orders ANTI JOIN winners USING (order_id)
        UNION ALL BY NAME SELECT * FROM winners
    )
    SELECT order_id, customer_id, order_status, {PARSED_TIMES}, payment_value, review_score,
           review_comment_message, update_id AS last_update_id
    FROM merged
    LEFT JOIN ({PAYMENT_TOTALS_SQL}) USING (order_id)
    LEFT JOIN ({LATEST_REVIEW_SQL}) USING (order_id)
"""

REFUSED_ORDER_CHANGES_SQL = f"""
    SELECT *, CASE WHEN order_id IS NULL THEN 'null_order_id' ELSE 'unknown_customer' END AS reason
    FROM order_updates WHERE order_id IS NULL OR {_UNKNOWN_CUSTOMER}
"""
