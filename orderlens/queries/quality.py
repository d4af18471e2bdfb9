"""Data quality checks for the raw exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.operators import cohorts, delivery, quality
from orderlens.queries.inputs import load_orders, load_scored_orders
from orderlens.schemas import PURCHASED
from orderlens.sources.exports import read_export


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys, distinguishing exact duplicates from conflicting rows."""
    tables = {name: read_export(spark, data_dir, name) for name in quality.EXPORT_KEYS}
    # An order can have many change records, so its key is only unique among inserts.
    tables["order_updates"] = tables["order_updates"].filter("change_type = 'insert'")
    violations = {
        name: quality.primary_key_violations(tables[name], key)
        for name, key in quality.EXPORT_KEYS.items()
    }
    return quality.union_with_label(violations, "table_name")


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing customers, orders, products, sellers or leads."""
    violations = (
        quality.foreign_key_violations(
            {name: read_export(spark, data_dir, name) for name in children},
            read_export(spark, data_dir, parent),
            quality.EXPORT_KEYS[parent],
        )
        for parent, children in quality.EXPORT_CHILDREN.items()
    )
    return reduce(DataFrame.union, violations)


def time_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparseable and valid order timestamps, and report the range of valid ones."""
    return quality.time_text_audit(read_export(spark, data_dir, "raw_orders"))


def milestone_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped and out-of-order milestones, which distort funnel counts and delivery times."""
    return quality.milestone_anomalies(load_orders(spark, data_dir))


def analysis_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained by each analysis to show the effect of its filters."""
    is_delivered_reviewed = delivery.is_delivered_and_reviewed()
    counts = load_scored_orders(spark, data_dir).agg(
        *aliased_exprs(orders="count(*)", dated_orders=f"count({PURCHASED})"),
        F.count_if(is_delivered_reviewed).alias("delivered_reviewed_orders"),
        F.count(F.when(is_delivered_reviewed, delivery.bounded_delivery_days())).alias(
            "delivery_in_range"
        ),
        *aliased_exprs(
            written_reviews="count(model_sentiment)",
            negative_reviews="count_if(model_sentiment = 'negative')",
        ),
    )
    cohort_row_count = quality.row_counts(
        {"cohort_rows": cohorts.retention(load_orders(spark, data_dir))}
    )
    return counts.unpivot([], counts.columns, "name", "n").union(cohort_row_count)
