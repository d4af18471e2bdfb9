"""Repeat purchase and retention analysis. Input orders must include ``customer_unique_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.labels import delivery_outcome
from orderlens.functions.times import elapsed_days, month_start
from orderlens.operators.skew import HotKeys
from orderlens.operators.star_schema import dated_orders, get_snapshot_time
from orderlens.schemas import DELIVERED, ESTIMATED_DELIVERY_COL, PERSON_KEY, PURCHASED
from orderlens.sources.scratch import materialize

HORIZON_DAYS = 90


def purchase_history(
    orders: DataFrame, *extra_cols: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build each person's purchase history from the dated orders with a non-null person key.

    Adds ``purchased_at``, ``order_no``, ``cohort_month``, ``next_purchase_at`` (strictly later, so
    orders from the same cart are not repeats), ``snapshot_at`` and ``repeated``: whether the next
    purchase falls within the horizon, or null if the horizon extends past the snapshot time.

    Most orders are ranked with a window partitioned by person. A reseller may place a large share
    of all orders, even with the same timestamp, so hot keys are split into blocks first.
    """
    orders = materialize(orders.select("order_id", PERSON_KEY, PURCHASED, *extra_cols))
    purchases = dated_orders(orders).filter(f"{PERSON_KEY} IS NOT NULL")
    purchases = purchases.withColumnRenamed(PURCHASED, "purchased_at")
    if hot_keys := HotKeys.find(purchases, PERSON_KEY):
        is_hot = hot_keys.parts() > 1
        ranked = _rank_orders(purchases.filter(~is_hot), PERSON_KEY).union(
            _rank_orders_in_blocks(purchases.filter(is_hot))
        )
    else:
        ranked = _rank_orders(purchases, PERSON_KEY)

    horizon_end = f"purchased_at + INTERVAL {horizon_days} DAYS"
    return ranked.withColumn(
        "snapshot_at", get_snapshot_time(orders).scalar()
    ).selectExpr(
        *purchases.columns,
        "order_no",
        "trunc(first_at, 'month') AS cohort_month",
        "next_at AS next_purchase_at",
        "snapshot_at",
        f"if({horizon_end} > snapshot_at, NULL, (next_at <= {horizon_end}) IS TRUE) AS repeated",
    )


def _rank_orders(purchases: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the order number and the first and next (strictly later) purchase times per partition."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}"
    desc_window = f"OVER ({partition_by} ORDER BY purchased_at DESC, order_id DESC)"
    return purchases.selectExpr(
        "*", f"lag(purchased_at) {desc_window} AS following_at"
    ).selectExpr(
        *purchases.columns,
        f"count(*) OVER ({partition_by}) + 1 - row_number() {desc_window} AS order_no",
        f"min(purchased_at) OVER ({partition_by}) AS first_at",
        f"min(nullif(following_at, purchased_at)) {desc_window} AS next_at",
    )


def _rank_orders_in_blocks(purchases: DataFrame) -> DataFrame:
    """Rank orders per person like ``_rank_orders``, using evenly sized range partitions (blocks).

    Orders are ranked within their block, then joined to a summary row per person and block that
    provides the rank offset, the overall first purchase and the next purchase after the block.
    """
    blocks = purchases.repartitionByRange(PERSON_KEY, "purchased_at", "order_id")
    # Spark resamples range boundaries on every execution, so materialise to keep the blocks stable.
    ranked = materialize(
        _rank_orders(
            blocks.withColumn("block", F.spark_partition_id()), PERSON_KEY, "block"
        )
    )
    asc_window = f"OVER (PARTITION BY {PERSON_KEY} ORDER BY block)"
    desc_window = f"OVER (PARTITION BY {PERSON_KEY} ORDER BY block DESC)"
    block_summary = (
        ranked.groupBy(PERSON_KEY, "block")
        .agg(
            *aliased_exprs(
                n="count(*)",
                opens="min(purchased_at)",
                moves_on="min(next_at)",
                closes="max(purchased_at)",
            )
        )
        # Ties on a block's last timestamp may extend into the next block, or span all of it.
        .selectExpr(
            "*",
            f"coalesce(nullif(lead(opens) {asc_window}, closes), lead(moves_on) {asc_window}) AS later",
        )
        .selectExpr(
            PERSON_KEY,
            "block",
            f"sum(n) {asc_window} - n AS n_before",
            f"min(opens) {asc_window} AS very_first_at",
            f"min(later) {desc_window} AS after_block_at",
        )
    )
    return ranked.join(block_summary, [PERSON_KEY, "block"]).selectExpr(
        *purchases.columns,
        "n_before + order_no AS order_no",
        "very_first_at AS first_at",
        "coalesce(next_at, after_block_at) AS next_at",
    )


def observed_orders(
    orders: DataFrame, *extra_cols: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the purchase history and delivery times of orders with a fully observed horizon."""
    passthrough_cols = (DELIVERED, ESTIMATED_DELIVERY_COL, *extra_cols)
    history = purchase_history(orders, *passthrough_cols, horizon_days=horizon_days)
    return history.filter("repeated IS NOT NULL")


def return_curve(orders: DataFrame) -> DataFrame:
    """Estimate the share of buyers yet to reorder after each day, by first delivery outcome.

    Uses the Kaplan-Meier estimator: buyers with no repeat purchase are right-censored at the
    snapshot time.
    """
    observation_end = F.coalesce("next_purchase_at", "snapshot_at")
    daily_counts = (
        purchase_history(orders, DELIVERED, ESTIMATED_DELIVERY_COL)
        .filter("order_no = 1")
        .groupBy(
            delivery_outcome().alias("delivery"),
            elapsed_days("purchased_at", observation_end).alias("day"),
        )
        .agg(*aliased_exprs(leaving="count(*)", returned="count(next_purchase_at)"))
    )
    at_risk = "sum(leaving) OVER (PARTITION BY delivery ORDER BY day DESC) AS at_risk"
    cumulative_window = Window.partitionBy("delivery").orderBy("day")
    return (
        daily_counts.selectExpr("delivery", "day", at_risk, "returned")
        .filter("returned > 0")
        .withColumn(
            "not_yet_returned",
            F.product(F.expr("1 - returned / at_risk")).over(cumulative_window),
        )
    )


def loss_from_late_delivery(observed: DataFrame) -> DataFrame:
    """Estimate the share of lapsed orders attributable to late delivery.

    The baseline for late orders is the repeat rate of on-time orders from the same month, which
    controls for seasonality. Months with no on-time orders are excluded.
    """
    monthly_counts = (
        observed.withColumn("delivery", delivery_outcome())
        .groupBy(month_start("purchased_at"))
        .agg(
            *aliased_exprs(
                late="count_if(delivery = 'late')",
                late_back="count_if(delivery = 'late' AND repeated)",
                punctual="count_if(delivery = 'on_time')",
                punctual_back="count_if(delivery = 'on_time' AND repeated)",
            )
        )
        .filter("punctual > 0")
    )
    totals = monthly_counts.selectExpr(
        "coalesce(sum(late + punctual), 0) AS n_orders",
        "coalesce(sum(late - late_back + punctual - punctual_back), 0) AS n_lapsed",
        "coalesce(sum(late), 0) AS n_late",
        "coalesce(sum(late_back), 0) AS late_repeats",
        "coalesce(sum(late * (punctual_back / punctual)), 0) AS expected_repeats",
    )
    return totals.selectExpr(
        "*",
        "try_divide(expected_repeats - late_repeats, n_lapsed) AS attributable_share",
    )
