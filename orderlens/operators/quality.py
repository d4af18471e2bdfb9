"""Data quality checks for key and timestamp constraints that Parquet cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from orderlens.functions.expressions import aliased_exprs, quoted, union_with_label
from orderlens.functions.times import parse_time
from orderlens.operators.joins import skew_aware_join
from orderlens.schemas import MILESTONES, ORDER_TIMESTAMP_COLUMNS

# The expected primary key of each export.
EXPORT_KEYS = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
    "raw_orders": "order_id",
    "raw_reviews": "review_id",
    "raw_leads": "mql_id",
    "raw_deals": "mql_id",
    "category_translation": "product_category_name",
    "order_updates": "order_id",
}

# The child exports that reference each parent's primary key through a column of the same name.
EXPORT_CHILDREN = {
    "raw_customers": ("raw_orders", "order_updates"),
    "raw_orders": ("raw_payments", "raw_reviews", "raw_order_items"),
    "raw_products": ("raw_order_items",),
    "raw_sellers": ("raw_order_items", "raw_deals"),
    "raw_leads": ("raw_deals",),
}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and row count ``n`` of each table."""
    counts = {name: df.selectExpr("count(*) AS n") for name, df in tables.items()}
    return union_with_label(counts, "name")


def primary_key_violations(df: DataFrame, key_col: str) -> DataFrame:
    """List null and duplicate keys. ``n_versions`` is 1 for harmless exact duplicates."""
    return (
        df.groupBy(*df.columns)
        .agg(*aliased_exprs(copies="count(*)"))
        .groupBy(*aliased_exprs(key_value=key_col))
        .agg(*aliased_exprs(n_rows="sum(copies)", n_versions="count(*)"))
        .filter("key_value IS NULL OR n_rows > 1")
    )


def key_summary(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row with the total row count and the count of rows with null or duplicate keys."""
    return (
        df.groupBy(key_col)
        .agg(*aliased_exprs(n="count(*)"))
        .selectExpr(
            "coalesce(sum(n), 0) AS candidate_rows",
            f"coalesce(sum(n) FILTER (WHERE {key_col} IS NULL OR n > 1), 0) AS key_violations",
        )
    )


def foreign_key_violations(
    child_tables: Mapping[str, DataFrame], parent_df: DataFrame, key_col: str
) -> DataFrame:
    """List non-null foreign keys missing from the parent, with row counts per child table."""
    foreign_keys = union_with_label(
        {name: df.select(key_col) for name, df in child_tables.items()}, "child_table"
    )
    return (
        foreign_keys.filter(f"{key_col} IS NOT NULL")
        .groupBy(key_col)
        .agg(
            *aliased_exprs(
                **{
                    name: f"count_if(child_table = {quoted(name)})"
                    for name in child_tables
                }
            )
        )
        .join(parent_df.select(key_col).distinct(), key_col, "left_anti")
        .unpivot(key_col, list(child_tables), "child_table", "n_rows")
        .filter("n_rows > 0")
        .selectExpr(
            "child_table",
            f"{quoted(key_col)} AS child_column",
            f"{key_col} AS key_value",
            "n_rows",
        )
    )


def flag_unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``unknown_customer``, true where a non-null customer ID is missing from ``customers``."""
    known_customers = (
        customers.select("customer_id").distinct().selectExpr("*", "true AS known")
    )
    return skew_aware_join(orders, known_customers, "customer_id").selectExpr(
        *orders.columns, "customer_id IS NOT NULL AND known IS NULL AS unknown_customer"
    )


def time_text_audit(raw_orders: DataFrame) -> DataFrame:
    """Profile each raw timestamp column: null, invalid and valid counts, and the valid range."""
    stack_args = ", ".join(
        f"'{name}', count(*) - count({name}), count({name}) - count(valid_{name}),"
        f" count(valid_{name}), min(valid_{name}), max(valid_{name})"
        for name in ORDER_TIMESTAMP_COLUMNS
    )
    parsed = raw_orders.withColumns(
        {f"valid_{name}": parse_time(name) for name in ORDER_TIMESTAMP_COLUMNS}
    )
    return parsed.selectExpr(
        f"stack({len(ORDER_TIMESTAMP_COLUMNS)}, {stack_args})"
        " AS (column_name, n_null, n_invalid, n_valid, earliest, latest)"
    )


def milestone_anomalies(orders: DataFrame) -> DataFrame:
    """List each order's skipped and out-of-order milestones."""

    def build_max_timestamp_sql(cols: list[str]) -> str:
        return f"array_max(array({', '.join(cols)}))" if cols else "NULL"

    timestamp_cols = list(MILESTONES.values())
    stack_args = ", ".join(
        f"'{stage}', {timestamp_cols[i]}, {build_max_timestamp_sql(timestamp_cols[:i])}, {build_max_timestamp_sql(timestamp_cols[i + 1 :])}"
        for i, stage in enumerate(MILESTONES)
    )
    return (
        orders.selectExpr(
            "order_id",
            f"stack({len(timestamp_cols)}, {stack_args}) AS (stage, reached, earlier, later)",
        )
        .filter("reached < earlier OR (reached IS NULL AND later IS NOT NULL)")
        .selectExpr(
            "order_id",
            "stage",
            "if(reached IS NULL, 'skipped', 'out_of_order') AS anomaly",
            "bigint(earlier - reached) AS seconds_early",
        )
    )
