"""Synthesis job: estimate lost repeat purchases by funnel outcome and complaint theme."""

from functools import partial

from orderlens.operators import repeat_causes, repeats, star_schema, themes
from orderlens.plans.sentiment_report import REVIEWS
from orderlens.schemas import APPROVED, COMMENT_COL, SHIPPED
from orderlens.session import run_concurrently
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import materialize
from orderlens.sources.warehouse import Warehouse

BY_THEME, BY_EXIT, BY_CAUSE = OUTPUTS = (
    "repeat_purchase_by_theme",
    "complaints_by_funnel_exit",
    "repeat_loss_by_cause",
)


def run(warehouse: Warehouse, results: ResultFolder) -> None:
    """Build the three reports from the warehouse and scored reviews, overwriting previous results.

    Existing scores are reused, and reviews are reduced to their themes before the join to orders.
    """
    orders = star_schema.with_customer(
        warehouse.table("fact_orders").drop(COMMENT_COL),
        warehouse.table("dim_customer"),
    )
    orders_with_themes = materialize(
        themes.with_review_themes(orders, results.read(REVIEWS))
    )
    observed = repeats.observed_orders(
        orders_with_themes, APPROVED, SHIPPED, "payment_value", "themes"
    )
    reports = (
        repeat_causes.repeat_rate_by_theme(observed),
        themes.theme_shares_by_funnel_exit(orders_with_themes),
        repeat_causes.loss_by_cause(observed),
    )
    run_concurrently(
        results.spark, (partial(results.write, *pair) for pair in zip(OUTPUTS, reports))
    )
