"""Delivery and rating metrics by seller and product category."""

from pyspark.sql import DataFrame

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.labels import delivery_outcome
from orderlens.functions.numbers import total_amount
from orderlens.operators.delivery import bounded_delivery_days
from orderlens.operators.distributions import quantile, running_counts
from orderlens.operators.joins import skew_aware_join
from orderlens.schemas import DELIVERED


def seller_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate item, order, delivery and rating metrics per seller.

    Item rows are deduplicated, and an order counts once for each of its sellers. Metrics are
    pre-aggregated by delivery days, which reduces even the largest seller to a few dozen rows.
    """
    sales = (
        items.filter("seller_id IS NOT NULL")
        .distinct()
        .groupBy("order_id", "seller_id")
        .agg(*aliased_exprs(n_items="count(*)"), total_amount("price").alias("revenue"))
    )
    outcomes = orders.select(
        "order_id",
        "review_score",
        *aliased_exprs(arrived=f"{DELIVERED} IS NOT NULL"),
        delivery_outcome().alias("delivery"),
        bounded_delivery_days().alias("days"),
    )
    metrics_by_delivery_days = (
        skew_aware_join(sales, outcomes, "order_id", "inner", like=items)
        .groupBy("seller_id", "days")
        .agg(
            *aliased_exprs(
                n="count(days)",
                n_orders="count(*)",
                n_items="sum(n_items)",
                revenue="sum(revenue)",
                delivered="count_if(arrived)",
                late="count_if(delivery = 'late')",
                stars="sum(review_score)",
                n_scores="count(review_score)",
            )
        )
    )
    return (
        running_counts(metrics_by_delivery_days, ["seller_id"], "days")
        .groupBy("seller_id")
        .agg(
            *aliased_exprs(
                n_items="sum(n_items)",
                revenue="sum(revenue)",
                n_orders="sum(n_orders)",
                delivered="sum(delivered)",
                late="sum(late)",
            ),
            quantile("days", 50).alias("median_delivery_days"),
            *aliased_exprs(mean_review_score="try_divide(sum(stars), sum(n_scores))"),
        )
    )


def category_scorecard(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate delivery, rating and text sentiment metrics per product category.

    ``products`` is the product dimension, and ``orders`` must include ``model_sentiment``. An order
    counts once per category of its items; unknown and untranslated products get a null category.
    """
    category_agg = aliased_exprs(product_category="min(product_category)")
    categories = products.groupBy("product_id").agg(*category_agg)
    order_categories = skew_aware_join(items, categories, "product_id").select(
        "order_id", "product_category"
    )
    return (
        skew_aware_join(
            order_categories.distinct(), orders, "order_id", "inner", like=items
        )
        .groupBy("product_category")
        .agg(
            *aliased_exprs(
                n_orders="count(*)",
                delivered=f"count({DELIVERED})",
                mean_review_score="avg(review_score)",
                written_reviews="count(model_sentiment)",
                negative_share="avg(int(model_sentiment = 'negative'))",
            )
        )
    )
