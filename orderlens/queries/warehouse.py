"""Queries for the warehouse tables, their intermediate transformations and incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import funnel, star_schema
from orderlens.plans import order_changes, warehouse_load
from orderlens.queries.inputs import (
    load_order_details,
    load_orders,
    create_temp_warehouse,
)
from orderlens.schemas import FUNNEL_VIEW
from orderlens.sources.exports import read_export
from orderlens.sources.scratch import create_scratch_folder
from orderlens.sources.warehouse import Warehouse, run_sql_on_tables

# An order is counted once per version of its customer. Both sides are pre-aggregated by customer,
# so a skewed key with many orders or versions contributes only a few rows to the join.
ORDERS_BY_STATE_AND_STATUS = """
    WITH orders AS (
        SELECT customer_id, order_status, count(*) AS n_orders, sum(payment_value) AS revenue,
               sum(review_score) AS stars, count(review_score) AS n_scores
        FROM fact_orders
        GROUP BY customer_id, order_status
    ),
    customers AS (
        SELECT customer_id, customer_state, count(*) AS n_versions
        FROM dim_customer
        GROUP BY customer_id, customer_state
    ),
    pairs AS (
        SELECT *, coalesce(n_versions, 1) AS times
        FROM orders LEFT JOIN customers USING (customer_id)
    )
    SELECT customer_state, order_status, sum(n_orders * times) AS n_orders,
           coalesce(sum(revenue * times), 0) AS revenue,
           try_divide(sum(stars * times), sum(n_scores * times)) AS mean_review_score
    FROM pairs
    GROUP BY customer_state, order_status
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their five timestamp columns parsed; invalid values become null."""
    return load_orders(spark, data_dir)


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total payment value for each order."""
    return star_schema.payment_totals(read_export(spark, data_dir, "raw_payments"))


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order."""
    return star_schema.latest_review(read_export(spark, data_dir, "raw_reviews"))


def orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their total payment, which is null for unpaid orders."""
    return load_orders(spark, data_dir, payments=True)


def orders_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with the score and comment of their latest review."""
    return load_orders(spark, data_dir, reviews=True)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per order, with parsed timestamps, total payment and latest review."""
    return load_orders(spark, data_dir, payments=True, reviews=True)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the item fact table, allocating each order's payment across its items."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    items = read_export(spark, data_dir, "raw_order_items")
    warehouse_load.populate_item_fact(
        items, load_orders(spark, data_dir, payments=True), warehouse
    )
    return warehouse.table("fact_order_items")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension."""
    return star_schema.dim_customer(read_export(spark, data_dir, "raw_customers"))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension."""
    return star_schema.dim_seller(read_export(spark, data_dir, "raw_sellers"))


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product export with both Portuguese and English category names."""
    return star_schema.translate_categories(
        read_export(spark, data_dir, "raw_products"),
        read_export(spark, data_dir, "category_translation"),
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with English category names."""
    return star_schema.dim_product(
        read_export(spark, data_dir, "raw_products"),
        read_export(spark, data_dir, "category_translation"),
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension covering the orders' date range."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse_load.populate_date_dimension(load_orders(spark, data_dir), warehouse)
    return warehouse.table("dim_date")


def fact_marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing fact table: each lead with its closed deal, if any."""
    return star_schema.fact_marketing_funnel(
        read_export(spark, data_dir, "raw_leads"),
        read_export(spark, data_dir, "raw_deals"),
    )


def order_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's five funnel stages, also exposed as view ``v_order_funnel_stages``."""
    stages = funnel.order_stages(load_orders(spark, data_dir, reviews=True))
    return run_sql_on_tables(
        spark, {FUNNEL_VIEW: stages}, f"SELECT * FROM {FUNNEL_VIEW}"
    )


def sql_over_warehouse(
    spark: SparkSession, data_dir: str, statement: str = ORDERS_BY_STATE_AND_STATUS
) -> DataFrame:
    """Run SQL on ``fact_orders`` and ``dim_customer``; defaults to sales by state and status."""
    tables = {
        "fact_orders": fact_orders(spark, data_dir),
        "dim_customer": dim_customer(spark, data_dir),
    }
    return run_sql_on_tables(spark, tables, statement)


def append_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incremental exports of new orders to the fact table and return each batch's result."""
    return order_changes.append_exports(
        create_temp_warehouse(spark, data_dir),
        read_export(spark, data_dir, "order_updates"),
        load_order_details(spark, data_dir),
    )


def upsert_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incremental order exports into the order fact table and return the result."""
    orders = order_changes.CurrentOrders(spark, create_scratch_folder(spark, "orders"))
    orders.initialise(fact_orders(spark, data_dir))
    orders.merge(
        read_export(spark, data_dir, "order_updates"),
        load_order_details(spark, data_dir),
    )
    return orders.read()


def refused_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order updates that a merge would reject, with their rejection reasons."""
    updates = read_export(spark, data_dir, "order_updates")
    customers = read_export(spark, data_dir, "raw_customers")
    return order_changes.with_rejection_reason(updates, customers).filter(
        "reason IS NOT NULL"
    )
