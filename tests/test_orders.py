"""Tests for the order fact, funnel, cohorts, repeat purchases and leads, using hand-computed results."""

import random
from datetime import date, datetime, timedelta

from orderlens.operators import cohorts, delivery, funnel, leads, repeats, star_schema
from orderlens.operators.skew import ROW_THRESHOLD_CONF_KEY
from orderlens.schemas import (
    COMMENT_COL,
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
    PERSON_KEY,
    PURCHASED,
    RESULT_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    create_summary_df,
)
from tests.support import (
    create_export_df,
    create_order_fact_df,
    create_df,
    to_sorted_rows,
)

START = datetime(2022, 1, 1)


def after(days: int = 0, **more: int) -> datetime:
    return START + timedelta(days, **more)


def test_latest_review_takes_all_fields_from_same_row(spark):
    columns = (
        "order_id",
        "review_id",
        "review_creation_date",
        "review_score",
        COMMENT_COL,
    )
    reviews = [
        ("undated", "r9", "2022-02-01", 5, "dated"),
        ("undated", "r1", None, 1, "undated"),
        ("tied", "r1", "2022-01-01", 5, "lower id"),
        ("tied", "r2", "2022-01-01", None, "no score"),
        ("tied", "r2", "2022-01-01", 1, "\uffee"),
        ("tied", "r2", "2022-01-01", 1, "😠"),
        ("silent", "r9", "2022-01-01", 5, "older"),
        ("silent", "r1", "2022-01-02", None, None),
        (None, "r1", "2022-01-02", 3, "no order"),
    ]
    raw_df = create_export_df(
        spark, "raw_reviews", (dict(zip(columns, review)) for review in reviews)
    )
    latest_df = star_schema.latest_review(raw_df).select(
        "order_id", "review_score", COMMENT_COL, "n_reviews"
    )
    assert to_sorted_rows(latest_df) == [
        ("silent", None, None, 2),
        ("tied", 1, "😠", 4),
        ("undated", 1, "undated", 2),
    ]


def test_with_payment_distinguishes_unpaid_orders_from_missing_amounts(spark):
    amounts = [("a", 10.0), ("a", 5.5), ("a", float("nan")), ("b", None)]
    payments_df = create_summary_df(
        spark, amounts, {"order_id": "string", "payment_value": "double"}
    )
    orders_df = create_summary_df(spark, ["a", "b", "c"], {"order_id": "string"})
    totals_df = star_schema.with_payment(orders_df, payments_df)
    assert dict(to_sorted_rows(totals_df)) == {"a": 15.5, "b": 0.0, "c": None}


def test_drop_off_can_be_negative_zero_or_null(spark):
    counts_df = create_summary_df(
        spark, [(2000, 2000, 2050, 0, 7)], RESULT_SCHEMAS["funnel_stage_counts"]
    )
    assert to_sorted_rows(funnel.drop_off(counts_df).drop("stage", "n_orders")) == [
        (1, 0.0, "2,000"),
        (2, 0.0, "2,000 (+0.0%)"),
        (3, -2.5, "2,050 (+2.5%)"),
        (4, 100.0, "0 (-100.0%)"),
        (5, None, "7"),
    ]


def test_delivery_days_bounds_are_inclusive(spark):
    delivery_times = map(after, (-1, 0, 60, 61))
    orders = [
        {PURCHASED: START, DELIVERED: timestamp, "review_score": 3}
        for timestamp in delivery_times
    ]
    rated_df = delivery.rated_deliveries(create_order_fact_df(spark, orders))
    assert to_sorted_rows(rated_df.select("delivery_days")) == [(0,), (60,)]


def test_backlog_covers_days_without_purchases(spark):
    orders = [
        {PURCHASED: START, ESTIMATED_DELIVERY_COL: after(1), DELIVERED: after(3)},
        {PURCHASED: START},
        {PURCHASED: START, "order_status": "canceled"},
        {PURCHASED: after(4), ESTIMATED_DELIVERY_COL: START, DELIVERED: after(2)},
    ]
    daily_counts = [
        row[1:]
        for row in to_sorted_rows(
            funnel.open_backlog(create_order_fact_df(spark, orders))
        )
    ]
    assert daily_counts == [(2, 2, 0), (0, 2, 0), (0, 2, 1), (0, 1, 0), (1, 1, 0)]


def test_retention_detects_repeat_buyers_only_by_person_key(spark):
    orders_df = create_order_fact_df(
        spark,
        [
            {"customer_id": "c1", PERSON_KEY: "p", PURCHASED: datetime(2021, 12, 31)},
            {"customer_id": "c2", PERSON_KEY: "p", PURCHASED: datetime(2022, 2, 1)},
        ],
    )
    december = date(2021, 12, 1)
    february = date(2022, 2, 1)
    assert to_sorted_rows(cohorts.retention(orders_df)) == [
        (december, 0, 1),
        (february, 0, 1),
    ]
    assert to_sorted_rows(cohorts.retention(orders_df, PERSON_KEY)) == [
        (december, 0, 1),
        (december, 2, 1),
    ]


def test_purchase_history_handles_tied_timestamps_and_horizon_boundaries(spark):
    offsets = [(0, 0), (0, 0), (0, 1), (90, 1), (180, 2), (181, 0)]
    timestamps = [after(days, seconds=seconds) for days, seconds in offsets]
    orders = [
        *({PERSON_KEY: "p", PURCHASED: timestamp} for timestamp in timestamps),
        {PURCHASED: after(270)},
    ]
    history_df = repeats.purchase_history(create_order_fact_df(spark, orders))
    assert to_sorted_rows(
        history_df.select("order_id", "order_no", "next_purchase_at", "repeated")
    ) == [
        ("o0000", 1, timestamps[2], True),
        ("o0001", 2, timestamps[2], True),
        ("o0002", 3, timestamps[3], True),
        ("o0003", 4, timestamps[4], False),
        ("o0004", 5, timestamps[5], None),
        ("o0005", 6, None, None),
    ]


def test_block_ranking_of_skewed_histories_matches_default_ranking(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    # Some timestamps have only a few orders, while others have enough to span several blocks.
    days = [0] * 10 + [*range(1, 300, 7)] + [150] * 20 + [300] * 10
    person_ids = ["reseller"] * 30 + ["wholesaler"] * 20 + [None, *map(str, range(20))]
    random_orders = (
        {PERSON_KEY: rng.choice(person_ids), PURCHASED: after(rng.choice(days))}
        for _ in range(900)
    )
    orders_df = create_order_fact_df(session, random_orders)
    baseline_df = repeats.purchase_history(orders_df)
    session.conf.set(ROW_THRESHOLD_CONF_KEY, "50")
    block_ranked_df = repeats.purchase_history(orders_df)
    plans = (
        df._jdf.queryExecution().analyzed().toString()
        for df in (baseline_df, block_ranked_df)
    )
    assert ["block" in plan for plan in plans] == [False, True]
    assert to_sorted_rows(block_ranked_df) == to_sorted_rows(baseline_df)


def test_repeat_purchase_can_span_sellers_of_same_lead(spark):
    sales = [
        ("small", "p", 10),
        ("large", "p", 20),
        ("large", "q", 20),
        ("large", "r", 21),
    ]
    orders_df = create_order_fact_df(
        spark,
        (
            {PERSON_KEY: person_id, PURCHASED: after(day), DELIVERED: after(30)}
            for _, person_id, day in sales
        ),
    )
    items = (
        {"order_id": f"o{i:04d}", "seller_id": sale[0]} for i, sale in enumerate(sales)
    )
    deals = [
        ("both", "small", 10),
        ("both", "large", 0),
        ("signed too late", "small", 11),
        ("signed too late", "large", 0),
        ("one", "large", 0),
    ]
    marketing_df = create_df(
        spark,
        WAREHOUSE_SCHEMAS["fact_marketing_funnel"],
        (
            {
                "mql_id": lead,
                "origin": lead,
                "seller_id": seller,
                "won_date": after(day).date(),
            }
            for lead, seller, day in deals
        ),
    )
    funnel_df = leads.lead_to_repeat_funnel(
        marketing_df, create_export_df(spark, "raw_order_items", items), orders_df
    )
    assert to_sorted_rows(funnel_df) == [
        ("both", 1, 1, 1, 1, 1),
        ("one", 1, 1, 1, 1, 0),
        ("signed too late", 1, 1, 1, 1, 0),
    ]
