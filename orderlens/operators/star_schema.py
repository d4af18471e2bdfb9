"""Transformations from raw exports to the warehouse's dimension and fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.numbers import total_amount
from orderlens.functions.times import parse_date, parse_time
from orderlens.operators.joins import skew_aware_join
from orderlens.schemas import (
    COMMENT_COL,
    ORDER_TIMESTAMP_COLUMNS,
    PERSON_KEY,
    PURCHASED,
    TABLE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    conform_to_schema,
)

# Sort key whose maximum selects an order's latest review; the comment breaks remaining ties. Dates
# are compared as strings, and an undated review takes precedence over all dated ones.
_REVIEW_PRECEDENCE = (
    "review_creation_date IS NULL AS undated",
    "review_creation_date",
    "review_id",
    "review_score",
)


def parse_order_times(orders: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse the five timestamp columns of raw orders; invalid values become null."""
    return orders.withColumns(
        {name: parse_time(name, time_format) for name in ORDER_TIMESTAMP_COLUMNS}
    )


def parse_and_audit_times(
    orders: DataFrame, time_format: str | None = None
) -> DataFrame:
    """Parse the timestamps and add ``n_unparsed``, the number of parse failures per order."""
    non_null_count = " + ".join(
        f"int({name} IS NOT NULL)" for name in ORDER_TIMESTAMP_COLUMNS
    )
    parsed = parse_order_times(
        orders.withColumn("n_unparsed", F.expr(non_null_count)), time_format
    )
    return parsed.withColumn("n_unparsed", F.expr(f"n_unparsed - ({non_null_count})"))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return the payment count and total payment value for each order."""
    return (
        payments.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *aliased_exprs(n_payments="count(*)"),
            total_amount("payment_value").alias("payment_value"),
        )
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """Return the latest review and the review count for each order. Also supports streaming."""
    columns = ("review_id", "review_score", COMMENT_COL, "review_creation_date")
    return _get_latest_reviews(reviews, COMMENT_COL).selectExpr(
        "order_id", *columns, "n_reviews"
    )


def _get_latest_reviews(reviews: DataFrame, *tie_breakers: str) -> DataFrame:
    latest_sql = f"max(struct({', '.join((*_REVIEW_PRECEDENCE, *tie_breakers))}))"
    return (
        reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*aliased_exprs(latest=latest_sql, n_reviews="count(*)"))
        .selectExpr("order_id", "latest.*", "n_reviews")
    )


def with_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's total payment, or null if it has no payment rows."""
    return orders.join(payment_totals(payments).drop("n_payments"), "order_id", "left")


def with_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the score and comment of each order's latest review."""
    latest_reviews = latest_review(reviews).select(
        "order_id", "review_score", COMMENT_COL
    )
    return orders.join(latest_reviews, "order_id", "left")


def with_review_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add only the score of each order's latest review, without reading or shuffling comments.

    Comments only break ties between reviews with the same score, so the column can be pruned.
    """
    return orders.join(
        _get_latest_reviews(reviews).select("order_id", "review_score"),
        "order_id",
        "left",
    )


def get_customer_attribute(customers: DataFrame, attribute: str) -> DataFrame:
    """Return one attribute value per customer, taking the minimum if their rows conflict."""
    return customers.groupBy("customer_id").agg(F.min(attribute).alias(attribute))


def with_customer(
    orders: DataFrame, customers: DataFrame, attribute: str = PERSON_KEY
) -> DataFrame:
    """Add a customer attribute (the person key by default) without duplicating order rows."""
    return skew_aware_join(
        orders, get_customer_attribute(customers, attribute), "customer_id"
    )


def dated_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null purchase timestamp."""
    return orders.filter(f"{PURCHASED} IS NOT NULL")


def get_snapshot_time(orders: DataFrame) -> DataFrame:
    """Return one row with the latest purchase timestamp, which analyses use as their as-of time."""
    return orders.agg(*aliased_exprs(snapshot_at=f"max({PURCHASED})"))


def fact_orders(
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    time_format: str | None = None,
) -> DataFrame:
    """Enrich each raw order row with parsed timestamps, its total payment and its latest review."""
    return with_review(
        with_payment(parse_order_times(orders, time_format), payments), reviews
    )


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate the items of known orders and add the purchase date and allocated payment.

    Each order's payment is allocated in proportion to price plus freight, or equally if all weights
    are zero. Amounts that are not finite and positive are treated as zero.
    """
    amounts = (
        f"if({x} > 0 AND {x} < double('inf'), {x}, 0)"
        for x in ("price", "freight_value")
    )
    deduped = items.distinct().withColumn("weight", F.expr(" + ".join(amounts)))
    totals = deduped.groupBy("order_id").agg(
        *aliased_exprs(n_items="count(*)", total="sum(weight)")
    )
    order_attrs = orders.selectExpr(
        "order_id", f"date({PURCHASED}) AS date_key", "payment_value"
    )
    joined = skew_aware_join(
        deduped, totals.join(order_attrs, "order_id"), "order_id", "inner", like=items
    )
    item_payment = F.expr("payment_value * if(total > 0, weight / total, 1 / n_items)")
    allocated = joined.withColumn("payment_value", item_payment)
    return conform_to_schema(allocated, TABLE_SCHEMAS["fact_order_items"])


def dim_customer(customers: DataFrame) -> DataFrame:
    """Drop only exact duplicate customers, so the key check can detect conflicting rows."""
    return conform_to_schema(customers, WAREHOUSE_SCHEMAS["dim_customer"]).distinct()


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Drop only exact duplicate sellers, so the key check can detect conflicting rows."""
    return conform_to_schema(sellers, WAREHOUSE_SCHEMAS["dim_seller"]).distinct()


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English ``product_category`` (null if untranslated) using a null-safe join."""
    # Wrap the join key in an array: unlike bare nulls, arrays containing null compare equal.
    join_key = "array(product_category_name) AS original"
    lookup = translation.selectExpr(
        join_key, "product_category_name_english AS product_category"
    )
    return skew_aware_join(products.selectExpr("*", join_key), lookup, "original").drop(
        "original"
    )


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return the distinct products with their English category names."""
    translated = translate_categories(products, translation.distinct())
    return conform_to_schema(translated, WAREHOUSE_SCHEMAS["dim_product"]).distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest order timestamp."""
    timestamp_cols = ", ".join(ORDER_TIMESTAMP_COLUMNS)
    date_range = f"sequence(date(min(least({timestamp_cols}))), date(max(greatest({timestamp_cols}))))"
    return (
        orders.agg(*aliased_exprs(days=date_range))
        .selectExpr("explode(days) AS date_key")
        .selectExpr(
            "date_key",
            "year(date_key) AS year",
            "month(date_key) AS month",
            "day(date_key) AS day",
            "date_format(date_key, 'EEEE') AS weekday",
        )
    )


def fact_marketing_funnel(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Left join leads to their deals; deal columns are null for leads without one.

    A hot key on the right side of a left join cannot be split, so won and open leads are joined
    separately.
    """
    leads = leads.withColumn("first_contact_date", parse_date("first_contact_date"))
    deals = deals.withColumn("won_date", parse_date("won_date"))
    won_leads = skew_aware_join(deals, leads, "mql_id", "inner")
    open_leads = leads.join(deals.select("mql_id").distinct(), "mql_id", "left_anti")
    all_leads = won_leads.unionByName(open_leads, allowMissingColumns=True)
    return conform_to_schema(all_leads, WAREHOUSE_SCHEMAS["fact_marketing_funnel"])
