"""Check queries against hand-calculated results for a synthetic dataset of eight orders."""

import math
from collections import Counter
from datetime import date, datetime

import pytest

from orderlens.queries.catalog import all_queries
from orderlens.schemas import (
    COMMENT_COL,
    EXPORT_SCHEMAS,
    ORDER_TIMESTAMP_COLUMNS,
    PERSON_KEY,
)
from tests.support import to_sorted_rows, write_exports

SECONDS_PER_DAY = 86_400
JAN = date(2022, 1, 1)
FEB = date(2022, 2, 1)
APR = date(2022, 4, 1)

# Status and up to five timestamps in 2022. Ana reorders after 90 days, Bia after 91, Caio after 12.
ORDERS = {
    "ana1": ("delivered", "01-01", "01-02", "01-03", "01-11", "01-10"),
    "ana2": ("delivered", "04-01", "04-01", "04-02", "04-05 23:00:00", "04-05"),
    "bia1": ("delivered", "01-10", None, "01-12", "01-14", "01-20"),
    "bia2": ("canceled", "04-11", "04-10"),
    "caio1": ("delivered", "01-20", "01-21", "01-22", "01-24", "01-24"),
    "caio2": (None, "02-01", "ontem"),
    "stranger": ("created", "12-31"),
    "undated": ("created", "02-30"),
}
PAYMENTS = {"ana1": 100, "ana2": 50, "bia1": 30, "caio1": 20, "caio2": 10}
REVIEWS = {
    "ana1": (1, "Atraso na entrega, caixa ruim"),
    "ana2": (5, "caixa é ruim"),
    "bia1": (2, "bom na entrega"),
    "bia2": (None, "péssimo"),
    "caio1": (2, None),
    "caio2": (3, "atraso na entrega"),
}
# Row values follow the column order of each export's schema.
OTHER_EXPORTS = {
    "raw_order_items": [
        *[("ana1", 1, "p1", "s1", None, 60, 20)] * 2,
        ("ana1", 2, "p2", "s2", None, 20),
        ("ana2", 1, "p1", "s1"),
        ("ana2", 2, "p1", "s1", None, math.nan, -1),
        ("bia2", 1, "px", "sx", None, 5),
        ("ghost", 1, "p1", "s1", None, 9),
    ],
    "raw_products": [("p1", "casa"), ("p2", "moda")],
    "raw_sellers": [("s1",), ("s2",)],
    "category_translation": [("casa", "home"), (None, "unnamed")],
    "raw_leads": [
        ("m1", "2022-01-10", "A", "paid"),
        ("m2", "2022-01-20", "B", "paid"),
        ("m3", "2022-01-25", "A", "paid"),
        ("m4", None, "A", None),
        ("m5", "2022-02-01", None, "unknown"),
    ],
    "raw_deals": [
        *[("m1", "s1", "2022-03-01", "home")] * 2,
        ("m1", "s2", "2022-03-11", "home"),
        ("m2", None, "2022-01-15"),
        ("m4", "s1", "2022-01-01"),
        ("mx", "s1"),
    ],
    "sentiment_lexicon": [("bom", 1), ("ruim", -1), ("péssimo", -1), ("atraso", -1)],
}

EXPECTED_RESULTS = {
    "primary_key_violations": [
        ("raw_customers", "ana1", 2, 1),
        ("raw_deals", "m1", 3, 2),
        ("category_translation", None, 1, 1),
    ],
    "foreign_key_violations": [
        ("raw_orders", "customer_id", "stranger", 1),
        ("raw_order_items", "order_id", "ghost", 1),
        ("raw_order_items", "product_id", "px", 1),
        ("raw_order_items", "seller_id", "sx", 1),
        ("raw_deals", "mql_id", "mx", 1),
    ],
    "time_text_audit": [
        (
            ORDER_TIMESTAMP_COLUMNS[0],
            0,
            1,
            7,
            datetime(2022, 1, 1),
            datetime(2022, 12, 31),
        ),
        (
            ORDER_TIMESTAMP_COLUMNS[1],
            3,
            1,
            4,
            datetime(2022, 1, 2),
            datetime(2022, 4, 10),
        ),
        (
            ORDER_TIMESTAMP_COLUMNS[2],
            4,
            0,
            4,
            datetime(2022, 1, 3),
            datetime(2022, 4, 2),
        ),
        (
            ORDER_TIMESTAMP_COLUMNS[3],
            4,
            0,
            4,
            datetime(2022, 1, 11),
            datetime(2022, 4, 5, 23),
        ),
        (
            ORDER_TIMESTAMP_COLUMNS[4],
            4,
            0,
            4,
            datetime(2022, 1, 10),
            datetime(2022, 4, 5),
        ),
    ],
    "milestone_anomalies": [
        ("bia1", "approved", "skipped", None),
        ("bia2", "approved", "out_of_order", SECONDS_PER_DAY),
    ],
    "fact_order_items": [
        ("ana1", 1, "p1", "s1", JAN, 60, 20, 80),
        ("ana1", 2, "p2", "s2", JAN, 20, None, 20),
        ("ana2", 1, "p1", "s1", APR, None, None, 25),
        ("ana2", 2, "p1", "s1", APR, None, -1, 25),
        ("bia2", 1, "px", "sx", date(2022, 4, 11), 5, None, None),
    ],
    "seller_scorecard": [
        ("s1", 3, 60, 2, 2, 1, 4, 3),
        ("s2", 1, 20, 1, 1, 1, 10, 1),
        ("sx", 1, 5, 1, 0, 0, None, None),
    ],
    "category_scorecard": [("home", 2, 2, 3, 2, 1), (None, 2, 1, 1, 2, 1)],
    "stage_durations": [
        ("approval", 3, 1, 2 * SECONDS_PER_DAY / 3, SECONDS_PER_DAY, SECONDS_PER_DAY),
        ("handling", 3, 0, SECONDS_PER_DAY, SECONDS_PER_DAY, SECONDS_PER_DAY),
        (
            "transit",
            4,
            0,
            (16 * SECONDS_PER_DAY - 3600) / 4,
            2 * SECONDS_PER_DAY,
            8 * SECONDS_PER_DAY,
        ),
        (
            "total",
            4,
            0,
            (23 * SECONDS_PER_DAY - 3600) / 4,
            4 * SECONDS_PER_DAY,
            10 * SECONDS_PER_DAY,
        ),
    ],
    "funnel_exit_stages": [
        ("delivered", "delivered", 4, 4 / 8, 200, 2.5),
        ("approved", "canceled", 1, 1 / 8, 0, None),
        ("purchased", None, 1, 1 / 8, 10, 3),
        ("purchased", "created", 2, 2 / 8, 0, None),
    ],
    "review_score_by_lateness": [(-6, 1, 2, 1), (0, 2, 3.5, 0.5), (1, 1, 1, 1)],
    "cohort_revenue": [
        (JAN, 0, 3, 150, 150, 50),
        (JAN, 1, 1, 10, 160, 160 / 3),
        (JAN, 3, 2, 50, 210, 70),
    ],
    "repeat_purchase_by_theme": [
        ("delivery", 2, 1, 1 / 2, 1 / 4, 0.5),
        ("packaging", 2, 1, 1 / 2, 1 / 4, 0.5),
        ("other", 1, 0, 0, 2 / 5, None),
    ],
    "repeat_purchase_by_sentiment": [
        ("negative", "late", 1, 1, 1, 1),
        ("negative", "on_time", 1, 1, 0, 0),
        ("negative", "unknown", 2, 2, 0, 0),
        ("positive", "on_time", 1, 1, 0, 0),
        ("none", "on_time", 1, 1, 1, 1),
    ],
    "repeat_purchase_survival": [
        ("late", 90, 1, 1, 0),
        ("on_time", 12, 2, 1, 0.5),
        ("on_time", 91, 1, 1, 0),
    ],
    "repeat_loss_from_late_delivery": [(4, 2, 1, 1, 0.5, -0.25)],
    "synthesis_report": [
        ("delivered", "none", 2, 1, 50, 1, 0),
        ("late", "delivery", 1, 1, 100, 0.5, -0.5),
    ],
    "lead_conversion_by_origin": [
        ("paid", 3, 2, 2 / 3, 50),
        (None, 1, 1, 1, None),
        ("unknown", 1, 0, 0, None),
    ],
    "lead_time_to_convert": [("home", None, 2, 55, 50, 60)],
    "lead_cohort_conversion": [
        (JAN, 0, 3, 0, 0),
        (JAN, 2, 3, 1, 1 / 3),
        (FEB, 0, 1, 0, 0),
    ],
    "top_landing_pages": [
        ("paid", 1, "B", 1, 1, 1),
        ("paid", 2, "A", 2, 1, 0.5),
        (None, 1, "A", 1, 1, 1),
    ],
    "lead_to_repeat_funnel": [
        ("paid", 3, 2, 1, 1, 0),
        (None, 1, 1, 1, 1, 1),
        ("unknown", 1, 0, 0, 0, 0),
    ],
    "complaint_themes": [
        ("ana1", "delivery", 2),
        ("ana1", "packaging", 1),
        ("ana2", "packaging", 1),
        ("bia2", "other", 0),
        ("caio2", "delivery", 2),
    ],
    "complaint_theme_trend": [
        (JAN, "delivery", 2, 1, 0.5, None),
        (JAN, "packaging", 2, 1, 0.5, None),
        (JAN, "other", 2, 0, 0, None),
        (FEB, "delivery", 1, 1, 1, 0.5),
        (FEB, "packaging", 1, 0, 0, 0.5),
        (FEB, "other", 1, 0, 0, 0),
        (APR, "delivery", 2, 0, 0, None),
        (APR, "packaging", 2, 1, 0.5, None),
        (APR, "other", 2, 1, 0.5, None),
    ],
    "complaint_phrases": [
        (1, "atraso na", 2, 0, 2),
        (2, "caixa ruim", 2, 0, 2),
        (3, "entrega caixa", 1, 0, 1),
        (4, "na entrega", 2, 1, 1),
    ],
    "complaints_by_funnel_exit": [
        ("delivered", "delivery", 4, 2, 1, 0.5, 100),
        ("delivered", "packaging", 4, 2, 2, 1, 150),
        ("approved", "other", 1, 1, 1, 1, 0),
        ("purchased", "delivery", 3, 1, 1, 1, 10),
    ],
    "divergent_reviews": [
        ("ana2", "hidden_complaint", 5, 2, 3, 0.75, "caixa é ruim"),
        ("bia1", "hidden_praise", 2, 4, -2, 0.75, "bom na entrega"),
    ],
    "rfm_quintile_scores": [
        ("ana", 2, 1, 4, "214"),
        ("bia", 4, 1, 1, "411"),
        ("caio", 1, 1, 1, "111"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    orders = [
        (
            order_id,
            None if order_id == "undated" else order_id,
            status,
            *(t and f"2022-{t}" for t in timestamps),
        )
        for order_id, (status, *timestamps) in ORDERS.items()
    ]
    tables = {
        name: [dict(zip(EXPORT_SCHEMAS[name], row)) for row in rows]
        for name, rows in {**OTHER_EXPORTS, "raw_orders": orders}.items()
    }
    customer_ids = [
        order_id for order_id in ("ana1", *ORDERS) if order_id[-1].isdigit()
    ]
    tables["raw_customers"] = [
        {"customer_id": customer_id, PERSON_KEY: customer_id[:-1]}
        for customer_id in customer_ids
    ]
    tables["raw_payments"] = [
        {"order_id": order_id, "payment_value": amount}
        for order_id, amount in PAYMENTS.items()
    ]
    tables["raw_reviews"] = [
        {
            "review_id": order_id,
            "order_id": order_id,
            "review_score": score,
            COMMENT_COL: comment,
        }
        for order_id, (score, comment) in REVIEWS.items()
    ]
    return write_exports(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_results(spark, folder, name):
    def count_rounded_rows(rows):
        return Counter(
            tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows
        )

    assert count_rounded_rows(
        to_sorted_rows(all_queries()[name](spark, folder))
    ) == count_rounded_rows(EXPECTED_RESULTS[name])
