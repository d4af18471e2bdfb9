"""Approximate aggregates from fixed-size sketches that cover all rows and merge without a rescan."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.text import tokens
from orderlens.functions.times import calendar_months
from orderlens.operators.distributions import fill_missing_days
from orderlens.operators.star_schema import dated_orders
from orderlens.schemas import COMMENT_COL, PURCHASED

_CALENDAR_MONTHS = 12 * 10_000


def _buyer_sketch(buyer_key: str) -> str:
    """Return SQL for a HyperLogLog sketch of buyers (2 ** 14 registers, 0.8% standard error).

    Keys are hashed first because the sketch would ignore an empty string, which is a valid ID.
    """
    return f"hll_sketch_agg(xxhash64({buyer_key}), 14)"


def cohort_sketches(orders: DataFrame, buyer_key: str) -> DataFrame:
    """Estimate active buyers per cohort and month; order counts are exact.

    The ``buyers`` sketches can be stored and rolled up to quarters or years with ``hll_union_agg``.
    Orders are shuffled once, by buyer, as monthly histograms. These have a bin for every possible
    calendar month, so distinct months are never merged.
    """
    monthly_histogram = (
        f"histogram_numeric(trunc({PURCHASED}, 'month'), {_CALENDAR_MONTHS})"
    )
    return (
        dated_orders(orders)
        .filter(f"{buyer_key} IS NOT NULL")
        .groupBy(buyer_key)
        .agg(*aliased_exprs(months=monthly_histogram))
        .selectExpr(
            buyer_key,
            "array_min(months.x) AS cohort_month",
            "inline(months) AS (month, n)",
        )
        .groupBy(
            "cohort_month",
            calendar_months("cohort_month", "month").alias("month_number"),
        )
        .agg(*aliased_exprs(n_orders="sum(bigint(n))", buyers=_buyer_sketch(buyer_key)))
        .selectExpr("*", "greatest(hll_sketch_estimate(buyers), 1) AS active_customers")
    )


def rolling_active_buyers(
    orders: DataFrame, buyer_key: str, window_days: int = 90
) -> DataFrame:
    """Count orders and estimate distinct buyers over the trailing ``window_days`` for each day.

    Only daily sketches are shuffled. Dates are split into blocks of ``window_days``, so each window
    is a suffix of one block plus a prefix of the next. This takes two cumulative sketch unions,
    regardless of the window length.
    """
    daily_sketches = (
        dated_orders(orders)
        .filter(f"{buyer_key} IS NOT NULL")
        .groupBy(*aliased_exprs(day=f"date({PURCHASED})"))
        .agg(*aliased_exprs(n="count(*)", buyers=_buyer_sketch(buyer_key)))
    )
    partition_by = f"PARTITION BY floor(unix_date(day) / {window_days})"
    prefix_window = f"OVER ({partition_by} ORDER BY day ROWS UNBOUNDED PRECEDING)"
    suffix_window = f"OVER ({partition_by} ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cumulative_sketches = fill_missing_days(
        daily_sketches, days_before=window_days
    ).selectExpr(
        "day",
        "count(n) OVER (ORDER BY day) > 0 AS in_span",
        f"sum(n) {prefix_window} AS n_head",
        f"hll_union_agg(buyers) {prefix_window} AS head",
        f"sum(n) {suffix_window} AS n_tail",
        f"hll_union_agg(buyers) {suffix_window} AS tail",
    )
    partial_aggregates = cumulative_sketches.selectExpr(
        f"stack(2, day, in_span, n_head, head, day + {window_days}, false, n_tail, tail)"
        " AS (day, in_span, n, buyers)"
    )
    return (
        partial_aggregates.groupBy("day")
        .agg(
            *aliased_exprs(
                in_span="any(in_span)",
                n_orders="coalesce(sum(n), 0)",
                active_customers="hll_sketch_estimate(hll_union_agg(buyers) FILTER (WHERE n > 0))",
            )
        )
        .filter("in_span")
        .drop("in_span")
    )


def frequent_terms(
    reviews: DataFrame, min_share: float = 0.004, max_error: float = 0.001
) -> DataFrame:
    """Find the terms whose estimated share of all tokens is at least ``min_share``.

    Each count is off by at most ``max_error`` times the number of tokens. Only one frequent-items
    sketch per task is shuffled, regardless of vocabulary size.
    """
    if not 0 < max_error < min_share:
        raise ValueError("The error must lie between 0 and the share.")
    # At most max_terms terms can pass the threshold; a sketch of size m has error at most 3.5 / m.
    max_terms = math.ceil(1 / (min_share - max_error))
    sketch_size = math.ceil(3.5 / max_error)
    top_k_expr = f"approx_top_k(term, {max_terms}, {max(sketch_size, max_terms)})"
    return (
        reviews.select(F.explode(tokens(COMMENT_COL)).alias("term"))
        .agg(*aliased_exprs(terms=top_k_expr, total_tokens="count(*)"))
        .selectExpr("inline(terms) AS (term, estimated_count)", "total_tokens")
        .filter(f"estimated_count >= {min_share} * total_tokens")
    )
