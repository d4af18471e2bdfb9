"""DuckDB SQL equivalents of the ``segments`` queries."""

from orderlens.queries.warehouse_sql import ORDERS


def _rfm_features_sql(key: str, key_alias: str) -> str:
    return f"""
        SELECT {key} AS {key_alias},
               min(date_diff('second', bought, snapshot_at)) // 86400 AS recency_days,
               count(DISTINCT order_id) AS frequency, coalesce(sum(payment_value), 0) AS monetary
        FROM {ORDERS} WHERE bought IS NOT NULL AND {key} IS NOT NULL GROUP BY {key}
    """


def _z_score_sql(feature: str) -> str:
    return f"""
        CASE WHEN min({feature}) OVER () = max({feature}) OVER () THEN 0
             ELSE ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER () END
    """


def _score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


DATED_ORDERS_SQL = f"""
    SELECT order_id, customer_id, order_purchase_timestamp, payment_value
    FROM {ORDERS} WHERE bought IS NOT NULL
"""

SNAPSHOT_DATE_SQL = f"SELECT max(bought) AS snapshot_at FROM {ORDERS}"

RFM_FEATURES_SQL = _rfm_features_sql("customer_id", "customer_id")

RFM_FEATURES_BY_PERSON_SQL = _rfm_features_sql("person", "customer_unique_id")

STANDARDIZE_FEATURES_SQL = f"""
    SELECT customer_id, {_z_score_sql("recency_days")} AS recency_z,
           {_z_score_sql("frequency")} AS frequency_z, {_z_score_sql("monetary")} AS monetary_z
    FROM ({RFM_FEATURES_SQL})
"""

RFM_QUINTILE_SCORES_SQL = f"""
    SELECT customer_unique_id, {_score("recency_days DESC")} AS r_score,
           {_score("frequency")} AS f_score, {_score("round(monetary, 2)")} AS m_score,
           concat(r_score, f_score, m_score) AS rfm_code
    FROM ({RFM_FEATURES_BY_PERSON_SQL})
"""
