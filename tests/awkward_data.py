"""A small synthetic marketplace dataset with frequent edge cases.

IDs, timestamps and text are sampled from small pools, so ties, duplicates, conflicting records,
hot keys and orphaned foreign keys all occur many times.
"""

import random
from datetime import date, datetime, timedelta

from orderlens.schemas import COMMENT_COL, ORDER_TIMESTAMP_COLUMNS

LEXICON = {
    "bom": 1,
    "ótimo": 2,
    "top": 1,
    "ruim": -1,
    "péssimo": -1,
    "atraso": -1,
    "d'água": 1,
}

_INVALID_TIMESTAMPS = (
    None,
    "",
    "sem data",
    "0000-00-00 00:00:00",
    "2022-02-30 10:15:00",
    "2022-05-10 24:00:00",
    "2022-05-10 10:00",
    "2022-05-10 10:00:00Z",
    "2022-05-10 10:00:00.5",
    " 2022-05-10",
    "2022-05-10\n",
    "2022-5-1",
    "31/12/2021 18:40",
)
_WORDS = (
    *LEXICON,
    *"RUIM Péssimo não sem entrega prazo caixa loja cartão cartao defeito é o x_1 42 ² 😠".split(),
    "pe\u0301ssimo",
)
_EDGE_CASE_COMMENTS = (
    None,
    None,
    "",
    " ",
    " \u3000",
    "\n",
    "\t",
    "NA",
    ' "ruim", \\ \r\n',
    "\uffee",
    "😠",
    "xx " * 511 + "ruim ótimo ótimo entrega",
)


def generate_edge_case_exports(
    seed: int = 7, n_orders: int = 400
) -> dict[str, list[dict]]:
    """Generate the records for every export, keyed by export name."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def generate_key(
        prefix: str, cardinality: int, nullable: bool = True
    ) -> str | None:
        draw = rng.random()
        if nullable and draw < 0.05:
            return None
        return f"{prefix}{0 if draw > 0.7 else rng.randrange(cardinality)}"

    def generate_timestamp() -> datetime:
        offset = timedelta(
            days=10 * rng.randrange(45), seconds=pick(0, 0, 1, 1800, 3600, 86_399)
        )
        return datetime(2021, 10, 31) + offset

    def to_raw_timestamp(timestamp: datetime) -> str | None:
        if rng.random() < 0.12:
            return rng.choice(_INVALID_TIMESTAMPS)
        return pick(
            str(timestamp), str(timestamp), timestamp.isoformat(), str(timestamp.date())
        )

    def generate_order(order_id: str | None) -> dict:
        purchased_at = generate_timestamp()
        other_timestamps = (
            purchased_at + timedelta(days=pick(-1, 0, 2, 9, 30, 60, 61))
            for _ in ORDER_TIMESTAMP_COLUMNS[1:]
        )
        return {
            "order_id": order_id,
            "customer_id": generate_key("c", n_orders),
            "order_status": pick(
                "delivered", "Delivered", "canceled", "unavailable", None
            ),
            **dict(
                zip(
                    ORDER_TIMESTAMP_COLUMNS,
                    map(to_raw_timestamp, (purchased_at, *other_timestamps)),
                )
            ),
        }

    def generate_comment() -> str | None:
        if rng.random() < 0.25:
            return rng.choice(_EDGE_CASE_COMMENTS)
        return pick(" ", ", ", "\r\n").join(rng.choices(_WORDS, k=rng.randint(1, 9)))

    def generate_amount() -> float | None:
        return pick(
            None, float("nan"), 0.0, -5.25, 0.1, 0.2, 0.3, rng.randrange(90_000) / 100
        )

    def generate_with_duplicates(count: int, record_factory) -> list[dict]:
        records = [record_factory() for _ in range(count)]
        return records + rng.choices(records, k=count // 10)

    def generate_update(
        update_id: int, day: int, change_type: str, payload: dict
    ) -> dict:
        metadata = {
            "export_date": date(2023, 1, day),
            "changed_at": generate_timestamp(),
        }
        return {
            "update_id": update_id,
            "change_type": change_type,
            **metadata,
            **payload,
        }

    update_keys = rng.sample(
        [(update_id, day) for update_id in range(60) for day in (4, 7)], 90
    )
    updates = [
        generate_update(
            *update_key,
            pick("insert", "update", "Insert"),
            generate_order(generate_key("o", n_orders + 60)),
        )
        for update_key in update_keys
    ]
    # The Jan 11 export conflicts with Jan 10 on "n2", so Jan 12 can reuse its other ID, "n3".
    insert_keys = (
        (10, "n1"),
        (10, "n2"),
        (11, "n2"),
        (11, "n3"),
        (12, "n3"),
        (13, "o1"),
    )
    inserts = [
        generate_update(
            100 - i, day, "insert", {**generate_order(order_id), "customer_id": None}
        )
        for i, (day, order_id) in enumerate(insert_keys)
    ]
    categories = ("casa", "Casa", "moda", "jogos", None)

    return {
        "raw_orders": [generate_order(f"o{i}") for i in range(n_orders)],
        "order_updates": updates + updates[:9] + inserts,
        "raw_customers": generate_with_duplicates(
            3 * n_orders,
            lambda: {
                "customer_id": generate_key("c", n_orders, nullable=False),
                "customer_unique_id": pick(
                    None, *[f"p{rng.randrange(n_orders // 3)}"] * 6
                ),
                "customer_city": pick("Belém", "belem ", None),
                "customer_state": pick("PA", "pa", "SP", None),
            },
        ),
        "raw_order_items": generate_with_duplicates(
            2 * n_orders,
            lambda: {
                "order_id": generate_key("o", n_orders + 20, nullable=False),
                "order_item_id": pick(1, 2),
                "product_id": generate_key("i", 40),
                "seller_id": generate_key("s", 60),
                "price": generate_amount(),
            },
        ),
        "raw_payments": generate_with_duplicates(
            2 * n_orders,
            lambda: {
                "order_id": generate_key("o", n_orders + 60),
                "payment_value": generate_amount(),
            },
        ),
        "raw_reviews": generate_with_duplicates(
            4 * n_orders,
            lambda: {
                "review_id": pick("r1", "r2", "R3"),
                "order_id": generate_key("o", n_orders + 60),
                "review_score": pick(None, 0, 1, 2, 3, 4, 5, 5, 9),
                COMMENT_COL: generate_comment(),
                "review_creation_date": pick(
                    None, "", "2022-01-05", "2022-01-05", "sem data"
                ),
                "review_answer_timestamp": to_raw_timestamp(generate_timestamp()),
            },
        ),
        "raw_products": generate_with_duplicates(
            60,
            lambda: {
                "product_id": generate_key("i", 35, nullable=False),
                "product_category_name": rng.choice(categories),
                "product_photos_qty": pick(1, None),
                "product_weight_g": pick(None, float("nan"), 0.0, 250.0),
            },
        ),
        "raw_sellers": generate_with_duplicates(
            60,
            lambda: {
                "seller_id": generate_key("s", 50, nullable=False),
                "seller_zip_code_prefix": pick("01000", None),
                "seller_city": pick("Natal", "natal", None),
            },
        ),
        "raw_leads": [
            {
                "mql_id": f"m{i}",
                "first_contact_date": to_raw_timestamp(generate_timestamp()),
                "landing_page_id": generate_key("l", 12),
                "origin": pick("paid", "Paid", "unknown", None),
            }
            for i in range(150)
        ],
        "raw_deals": generate_with_duplicates(
            450,
            lambda: {
                "mql_id": generate_key("m", 160, nullable=False),
                "seller_id": generate_key("s", 65),
                "won_date": to_raw_timestamp(generate_timestamp()),
                "business_segment": pick("toys", None),
                "lead_type": pick("online", "offline", None),
            },
        ),
        "category_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in (
                ("casa", "home"),
                ("casa", "home"),
                ("casa", "House"),
                ("moda", None),
                (None, "unsorted"),
            )
        ],
        "sentiment_lexicon": [
            {"word": word, "polarity": LEXICON[word]} for word in LEXICON
        ],
    }
