"""Schemas for the raw exports, warehouse tables and result files."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column name to Spark SQL type, in column order.
Columns = Mapping[str, str]


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Order milestones in funnel order, mapped to their timestamp columns.
MILESTONES = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}
PURCHASED, APPROVED, SHIPPED, DELIVERED = MILESTONES.values()
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (*MILESTONES.values(), ESTIMATED_DELIVERY_COL)
FUNNEL_STAGES = (*MILESTONES, "reviewed")

COMMENT_COL = "review_comment_message"
# A customer_id is issued per order; only this column identifies repeat customers.
PERSON_KEY = "customer_unique_id"

_ORDER_STRING_COLUMNS = _string_columns("order_id", "customer_id", "order_status")
_RAW_ORDER_SCHEMA = _ORDER_STRING_COLUMNS | _string_columns(*ORDER_TIMESTAMP_COLUMNS)
PARSED_ORDER_SCHEMA = _ORDER_STRING_COLUMNS | dict.fromkeys(
    ORDER_TIMESTAMP_COLUMNS, "timestamp_ntz"
)

EXPORT_SCHEMAS: dict[str, Columns] = {
    "raw_orders": _RAW_ORDER_SCHEMA,
    "order_updates": {
        "update_id": "bigint",
        "export_date": "date",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        **_RAW_ORDER_SCHEMA,
    },
    "raw_customers": _string_columns(
        "customer_id",
        PERSON_KEY,
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        **_string_columns("product_id", "seller_id", "shipping_limit_date"),
        "price": "double",
        "freight_value": "double",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "raw_reviews": {
        **_string_columns("review_id", "order_id"),
        "review_score": "int",
        **_string_columns("review_comment_title", COMMENT_COL),
        **_string_columns("review_creation_date", "review_answer_timestamp"),
    },
    "raw_products": {
        **_string_columns("product_id", "product_category_name"),
        "product_photos_qty": "int",
        "product_weight_g": "double",
    },
    "raw_sellers": _string_columns(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    ),
    "raw_leads": _string_columns(
        "mql_id", "first_contact_date", "landing_page_id", "origin"
    ),
    "raw_deals": _string_columns(
        "mql_id", "seller_id", "won_date", "business_segment", "lead_type"
    ),
    "category_translation": _string_columns(
        "product_category_name", "product_category_name_english"
    ),
    "sentiment_lexicon": {"word": "string", "polarity": "int"},
    "word_vectors": {"word": "string", "vector": "array<float>"},
}

# The first column of each table is its primary key.
WAREHOUSE_SCHEMAS: dict[str, Columns] = {
    "dim_customer": _string_columns(
        "customer_id", PERSON_KEY, "customer_city", "customer_state"
    ),
    "dim_product": {
        **_string_columns("product_id", "product_category"),
        "product_weight_g": "double",
        "product_photos_qty": "int",
    },
    "dim_seller": _string_columns("seller_id", "seller_city", "seller_state"),
    "dim_date": {
        "date_key": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "weekday": "string",
    },
    "fact_orders": {
        **PARSED_ORDER_SCHEMA,
        "payment_value": "double",
        "review_score": "int",
        COMMENT_COL: "string",
    },
    "fact_marketing_funnel": {
        "mql_id": "string",
        "first_contact_date": "date",
        **_string_columns("landing_page_id", "origin", "seller_id"),
        "won_date": "date",
        **_string_columns("business_segment", "lead_type"),
    },
}

# All supported warehouse tables. The item fact table has no primary key and is loaded separately.
TABLE_SCHEMAS: dict[str, Columns] = {
    **WAREHOUSE_SCHEMAS,
    "fact_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        **_string_columns("product_id", "seller_id"),
        "date_key": "date",
        **dict.fromkeys(("price", "freight_value", "payment_value"), "double"),
    },
}

FUNNEL_VIEW = "v_order_funnel_stages"
FUNNEL_VIEW_COLUMNS = (
    "order_id",
    "customer_id",
    *(
        f"{column} AS stage_{i}_{stage}"
        for i, (stage, column) in enumerate(MILESTONES.items(), 1)
    ),
    "int(review_score IS NOT NULL) AS stage_5_reviewed",
    "review_score",
    COMMENT_COL,
)

RESULT_SCHEMAS: dict[str, Columns] = {
    "funnel_stage_counts": dict.fromkeys(FUNNEL_STAGES, "bigint"),
    "delivery_days_by_review_score": {"review_score": "int", "delivery_days": "double"},
    "cohort_retention_raw": {
        "cohort_month": "date",
        "month_number": "bigint",
        "active_customers": "bigint",
    },
    "reviews_with_sentiment": {
        **_string_columns("order_id", "customer_id"),
        "review_score": "int",
        **_string_columns(COMMENT_COL, "rating_sentiment"),
        "model_stars": "int",
        "model_confidence": "double",
        "model_sentiment": "string",
    },
    "negative_review_topics": {
        "topic": "int",
        "count": "bigint",
        "name": "string",
        "representation": "array<string>",
        "representative_docs": "array<string>",
    },
    "customer_rfm_segments": {
        "customer_id": "string",
        "recency_days": "bigint",
        "frequency": "bigint",
        "monetary": "double",
        "segment": "int",
    },
    "segment_profiles": {
        "segment": "int",
        **dict.fromkeys(("recency_days", "frequency", "monetary"), "double"),
        "customer_count": "bigint",
    },
    "segment_sentiment_crosstab": {
        "segment": "int",
        **dict.fromkeys(("negative", "neutral", "positive"), "double"),
    },
    "repeat_purchase_by_theme": {
        "theme": "string",
        **dict.fromkeys(("n_orders", "n_repeats"), "bigint"),
        **dict.fromkeys(
            ("repeat_rate", "baseline_rate", "times_less_likely"), "double"
        ),
    },
    "complaints_by_funnel_exit": {
        **_string_columns("exit_stage", "theme"),
        **dict.fromkeys(("stage_orders", "stage_negative", "n_complaints"), "bigint"),
        **dict.fromkeys(("share", "payment_value"), "double"),
    },
    "repeat_loss_by_cause": {
        **_string_columns("outcome", "theme"),
        **dict.fromkeys(("n_orders", "n_repeats"), "bigint"),
        **dict.fromkeys(
            ("payment_value", "expected_repeats", "attributable_share"), "double"
        ),
    },
}


def primary_key(table: str) -> str:
    """Return the primary key column of a warehouse table."""
    return next(iter(WAREHOUSE_SCHEMAS[table]))


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the columns by name and cast them to their target types.

    NaN becomes null, the only missing value in stored tables. Strings are cast to integers via
    decimal, because exports write values like ``2.0`` in integer columns that contain nulls.
    """
    source_types = dict(df.dtypes)

    def build_cast_expr(name: str, dtype: str) -> str:
        expr = f"`{name}`"
        if source_types.get(name) in ("float", "double"):
            expr = f"nanvl({expr}, NULL)"
        elif source_types.get(name) == "string" and dtype in ("int", "bigint"):
            expr = f"CAST({expr} AS decimal(19, 0))"
        return f"CAST({expr} AS {dtype}) AS `{name}`"

    return df.selectExpr(
        *(build_cast_expr(name, dtype) for name, dtype in columns.items())
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a job on Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
