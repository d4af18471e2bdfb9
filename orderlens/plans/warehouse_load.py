"""Load the raw CSV exports into the star schema as an all-or-nothing operation."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlens.operators import quality, star_schema
from orderlens.schemas import (
    COMMENT_COL,
    WAREHOUSE_SCHEMAS,
    primary_key,
    create_summary_df,
)
from orderlens.session import run_concurrently
from orderlens.sources.exports import CsvExports
from orderlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REQUIRED_EXPORTS = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_payments",
    "raw_reviews",
    "raw_products",
    "raw_sellers",
    "category_translation",
)
MARKETING_EXPORTS = ("raw_leads", "raw_deals")

_REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    COMMENT_COL,
    "review_creation_date",
)


class KeyCheckResult(NamedTuple):
    candidate_rows: int = 0
    key_violations: int = 0
    unknown_customers: int = 0


@dataclass(frozen=True)
class LoadResult:
    """Key validation results for each table."""

    warehouse: Warehouse
    checks: Mapping[str, KeyCheckResult]

    @property
    def accepted(self) -> bool:
        return not any(
            check.key_violations or check.unknown_customers
            for check in self.checks.values()
        )

    def summary(self) -> DataFrame:
        """Return one row per table with its validation results and current row count."""
        tables = {name: self.warehouse.table(name) for name in WAREHOUSE_SCHEMAS}
        row_counts = dict(quality.row_counts(tables).collect())
        metric_columns = dict.fromkeys(
            (*KeyCheckResult._fields, "stored_rows"), "bigint"
        )
        rows = [
            (name, *self.checks.get(name, KeyCheckResult()), row_counts[name])
            for name in WAREHOUSE_SCHEMAS
        ]
        return create_summary_df(
            self.warehouse.spark, rows, {"table_name": "string", **metric_columns}
        )


def run(exports: CsvExports, warehouse: Warehouse) -> LoadResult:
    """Overwrite the warehouse tables with data from the exports.

    Any null or duplicate key, or any order with an unknown customer, rejects the entire load and
    leaves the existing tables unchanged.
    """
    if missing := exports.missing(REQUIRED_EXPORTS):
        raise FileNotFoundError(f"Required exports are missing: {', '.join(missing)}")
    tables, _ = run_concurrently(
        warehouse.spark, [partial(_build_key_check_inputs, exports), warehouse.create]
    )
    payments = exports.read("raw_payments", ("order_id", "payment_value"))
    reviews = exports.read("raw_reviews", _REVIEW_COLUMNS)

    result = LoadResult(warehouse, check_keys(tables))
    if result.accepted:
        fact_args = (payments, reviews, exports.time_format)
        tables["fact_orders"] = star_schema.fact_orders(
            tables["fact_orders"], *fact_args
        )
        warehouse.replace(tables)
        logger.info("Loaded %d orders.", result.checks["fact_orders"].candidate_rows)
    else:
        logger.error("Refused the load: %s", result.checks)
    return result


def _build_key_check_inputs(exports: CsvExports) -> dict[str, DataFrame]:
    """Build the tables to validate, including the marketing fact only if both its exports exist.

    Payments and reviews do not affect keys, so orders are validated before joining them. A rejected
    load therefore never parses those two large exports.
    """
    read = exports.read
    tables = {
        "dim_customer": star_schema.dim_customer(
            read("raw_customers", WAREHOUSE_SCHEMAS["dim_customer"])
        ),
        "dim_product": star_schema.dim_product(
            read("raw_products"), read("category_translation")
        ),
        "dim_seller": star_schema.dim_seller(
            read("raw_sellers", WAREHOUSE_SCHEMAS["dim_seller"])
        ),
        "fact_orders": read("raw_orders"),
    }
    if missing := exports.missing(MARKETING_EXPORTS):
        logger.info("Skipping the marketing fact for lack of %s.", ", ".join(missing))
        return tables
    marketing = star_schema.fact_marketing_funnel(*map(read, MARKETING_EXPORTS))
    return {**tables, "fact_marketing_funnel": marketing}


def check_keys(tables: Mapping[str, DataFrame]) -> dict[str, KeyCheckResult]:
    """Validate each table's primary key and the foreign key from orders to customers."""
    orders = tables["fact_orders"]
    customers = tables["dim_customer"]
    orphan_orders = quality.flag_unknown_customers(orders, customers).filter(
        "unknown_customer"
    )
    summaries = [
        quality.key_summary(df, primary_key(name)) for name, df in tables.items()
    ]
    n_orphans, *summary_rows = run_concurrently(
        orders.sparkSession,
        [orphan_orders.count, *(summary.first for summary in summaries)],
    )
    return {
        name: KeyCheckResult(*metrics, n_orphans if name == "fact_orders" else 0)
        for name, metrics in zip(tables, summary_rows)
    }


def populate_date_dimension(orders: DataFrame, warehouse: Warehouse) -> None:
    """Write the date dimension covering the order timestamps; the main load leaves it empty."""
    warehouse.replace({"dim_date": star_schema.dim_date(orders)})


def populate_item_fact(
    items: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> None:
    """Write the order item fact table, which links orders to products, sellers and dates."""
    warehouse.replace({"fact_order_items": star_schema.fact_order_items(items, orders)})
