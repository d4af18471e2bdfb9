"""Incrementally update the order fact table from exports of new and changed orders.

Both jobs process all pending exports in a single pass over the large tables, then write one export
at a time. Each write contains only that export's rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.expressions import aliased_exprs, to_sql_literals
from orderlens.operators import star_schema
from orderlens.operators.joins import KeyFilter, build_key_filter
from orderlens.operators.quality import flag_unknown_customers
from orderlens.schemas import (
    EXPORT_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    conform_to_schema,
    to_ddl,
    create_summary_df,
)
from orderlens.sources.files import join
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.scratch import materialize
from orderlens.sources.versions import VersionedFolder
from orderlens.sources.warehouse import Warehouse

_VIOLATION_COLUMNS = ("null_keys", "repeated_keys", "stored_keys", "unknown_customers")
_APPEND_COLUMNS = {
    "export_date": "date",
    **dict.fromkeys(("offered_rows", *_VIOLATION_COLUMNS), "bigint"),
    "accepted": "boolean",
    "rows_after": "bigint",
}
_CURRENT_COLUMNS = {
    **WAREHOUSE_SCHEMAS["fact_orders"],
    "last_update_id": "bigint",
    "last_export_date": "date",
}
_REJECTED_COLUMNS = {**EXPORT_SCHEMAS["order_updates"], "reason": "string"}


@dataclass(frozen=True)
class OrderDetails:
    """The raw exports used to validate and enrich changed orders."""

    customers: DataFrame
    payments: DataFrame
    reviews: DataFrame

    def thinned(self, key_filter: KeyFilter) -> "OrderDetails":
        """Filter out rows for unrelated orders to avoid shuffling and aggregating them."""
        return OrderDetails(
            key_filter(self.customers, "customer_id"),
            key_filter(self.payments, "order_id"),
            key_filter(self.reviews, "order_id"),
        )

    def fact_rows(self, raw_orders: DataFrame) -> DataFrame:
        """Build fact rows from raw orders and materialize them for reuse across writes."""
        return materialize(
            star_schema.fact_orders(raw_orders, self.payments, self.reviews)
        )


def append_exports(
    warehouse: Warehouse, updates: DataFrame, details: OrderDetails
) -> DataFrame:
    """Append new orders to the order fact table by export date and return a summary per export.

    An export with a null, duplicate or existing order id, or an unknown customer, is rejected in
    full. Later exports are still processed.
    """
    inserts = updates.filter("change_type = 'insert'")
    key_filter = build_key_filter(inserts)
    existing = warehouse.table("fact_orders")
    details = details.thinned(key_filter)
    keys = materialize(
        _summarize_incoming_keys(
            inserts, key_filter(existing, "order_id"), details.customers
        )
    )
    exports = keys.groupBy("export_date").agg(
        *aliased_exprs(
            offered_rows="sum(copies)",
            null_keys="sum(if(order_id IS NULL, copies, 0))",
            repeated_keys="count_if(order_id IS NOT NULL AND copies > 1)",
            stored_keys="count(stored)",
            unknown_customers="sum(unknown_customers)",
            overlaps="any(size(offered_before) > 0)",
        )
    )

    n_rows = existing.count()
    accepted_dates = []
    report = []
    for export in sorted(exports.collect()):
        violations = {name: export[name] for name in _VIOLATION_COLUMNS}
        if export.overlaps and accepted_dates:
            conflict_condition = (
                f"arrays_overlap(offered_before, {_date_array_sql(accepted_dates)})"
            )
            violations["stored_keys"] += (
                _filter_by_export_date(keys, export.export_date)
                .filter(conflict_condition)
                .count()
            )
        is_valid = not any(violations.values())
        if is_valid:
            accepted_dates.append(export.export_date)
            n_rows += export.offered_rows
        metrics = (export.offered_rows, *violations.values())
        report.append((export.export_date, *metrics, is_valid, n_rows))

    if accepted_dates:
        fact_df = details.fact_rows(
            inserts.filter(
                f"array_contains({_date_array_sql(accepted_dates)}, export_date)"
            )
        )
        for export_date in accepted_dates:
            warehouse.append(
                "fact_orders", _filter_by_export_date(fact_df, export_date)
            )
    return create_summary_df(warehouse.spark, report, _APPEND_COLUMNS)


def _summarize_incoming_keys(
    inserts: DataFrame, existing: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per export and order id, listing the earlier exports containing each new id."""
    prior_exports_expr = (
        "collect_list(export_date) OVER (PARTITION BY order_id ORDER BY export_date"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        flag_unknown_customers(inserts, customers)
        .groupBy("export_date", "order_id")
        .agg(
            *aliased_exprs(
                copies="count(*)", unknown_customers="count_if(unknown_customer)"
            )
        )
        .join(existing.selectExpr("order_id", "true AS stored"), "order_id", "left")
        .selectExpr(
            "*",
            f"if(order_id IS NULL OR stored, array(), {prior_exports_expr}) AS offered_before",
        )
    )


class CurrentOrders:
    """The order fact table at ``location``, maintained by upserting exported changes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._table = KeyedTable(
            spark, join(location, "orders"), "order_id", _CURRENT_COLUMNS
        )
        self._refusals = VersionedFolder(spark, join(location, "refused"))

    def initialise(self, fact_df: DataFrame) -> None:
        """Run the initial load unless the table already exists."""
        if not self._table.exists():
            null_version_cols = aliased_exprs(
                last_update_id="NULL", last_export_date="NULL"
            )
            self._table.replace(fact_df.select("*", *null_version_cols))

    def read(self) -> DataFrame:
        """Return the current orders; ``last_update_id`` is null for orders never updated."""
        return self._table.read().drop("last_export_date")

    def refused(self) -> DataFrame:
        """Return the rejected changes, each with its ``reason``."""
        paths = [version.path for version in self._refusals.versions()]
        return self.spark.read.schema(to_ddl(_REJECTED_COLUMNS)).parquet(*paths)

    def merge(self, updates: DataFrame, details: OrderDetails) -> list[date]:
        """Merge pending exports in date order and return their dates.

        The change with the highest ``update_id`` replaces the order's entire row, so late-arriving
        older changes are ignored. Each export is committed separately, and an interrupted run
        resumes at the first uncommitted one. An export is identified by its date and a digest of
        its changes, so one that has since gained rows is merged again.
        """
        digest = "abs(sum(CAST(xxhash64(update_id) AS decimal(20, 0))))"
        exports = updates.groupBy("export_date").agg(
            *aliased_exprs(tag=f"concat_ws('-', export_date, count(*), {digest})")
        )
        merged_tags = self._table.tags()
        pending_tags = {
            day: tag for day, tag in sorted(exports.collect()) if tag not in merged_tags
        }
        if not pending_tags:
            return []
        pending = updates.filter(
            f"array_contains({_date_array_sql(pending_tags)}, export_date)"
        )
        key_filter = build_key_filter(pending)
        existing = key_filter(self._table.read(), "order_id")
        details = details.thinned(key_filter)
        checked = materialize(with_rejection_reason(pending, details.customers))
        self._keep_refused(checked.filter("reason IS NOT NULL"))
        fact_df = details.fact_rows(
            _effective_changes(checked.filter("reason IS NULL"), existing)
        )
        for export_date, tag in pending_tags.items():
            self._table.merge(_filter_by_export_date(fact_df, export_date), tag=tag)
        return list(pending_tags)

    def _keep_refused(self, rejected: DataFrame) -> None:
        join_keys = ["export_date", "update_id"]
        newly_rejected = rejected.join(
            self.refused().select(join_keys).distinct(), join_keys, "left_anti"
        )
        with self._refusals.add("changes") as version:
            conform_to_schema(newly_rejected, _REJECTED_COLUMNS).write.parquet(
                version.path
            )


def _effective_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest change per order and export, if it supersedes all prior versions."""
    value_columns = ", ".join(
        name for name in EXPORT_SCHEMAS["raw_orders"] if name != "order_id"
    )
    version = "struct(last_update_id, last_export_date)"
    existing_versions = existing.filter("last_update_id IS NOT NULL").selectExpr(
        "order_id", f"{version} AS stored_version"
    )
    running_max = (
        "max(last_update_id) OVER (PARTITION BY order_id ORDER BY export_date)"
    )
    return (
        changes.groupBy("order_id", "export_date")
        .agg(
            *aliased_exprs(
                change=f"max(struct(update_id AS last_update_id, {value_columns}))"
            )
        )
        .selectExpr(
            "order_id", "export_date", "export_date AS last_export_date", "change.*"
        )
        .selectExpr("*", f"{running_max} AS best_so_far")
        .filter("last_update_id = best_so_far")
        .join(existing_versions, "order_id", "left")
        .filter(f"stored_version IS NULL OR {version} > stored_version")
        .drop("best_so_far", "stored_version")
    )


def with_rejection_reason(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a change is rejected, or null if it is valid."""
    reason = (
        "CASE WHEN order_id IS NULL THEN 'null_order_id'"
        " WHEN unknown_customer THEN 'unknown_customer' END AS reason"
    )
    return flag_unknown_customers(updates, customers).selectExpr(
        *updates.columns, reason
    )


def _filter_by_export_date(df: DataFrame, export_date: date) -> DataFrame:
    return df.filter(f"export_date = DATE '{export_date}'")


def _date_array_sql(dates: Iterable[date]) -> str:
    return f"CAST(array({to_sql_literals(sorted(map(str, dates)))}) AS array<date>)"
