"""The marketing funnel: conversion from leads to sellers to repeat purchases.

``marketing`` is the marketing fact table, which has one row per lead and deal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.times import calendar_days, calendar_months, month_start
from orderlens.operators.distributions import quantile, running_counts
from orderlens.operators.joins import skew_aware_join
from orderlens.operators.star_schema import dated_orders
from orderlens.schemas import DELIVERED, PERSON_KEY, PURCHASED
from orderlens.sources.scratch import materialize, materialize_to_parquet

_CONVERSION = {
    "n_leads": "count(*)",
    "n_won": "count(won_date)",
    "conversion": "count(won_date) / count(*)",
}


def lead_outcomes(marketing: DataFrame) -> DataFrame:
    """Return one row per lead, with its earliest won date and days to conversion."""
    return (
        marketing.groupBy("mql_id", "first_contact_date", "landing_page_id", "origin")
        .agg(*aliased_exprs(won_date="min(won_date)"))
        .withColumn("days", calendar_days("first_contact_date", "won_date"))
    )


def conversion_by_origin(marketing: DataFrame) -> DataFrame:
    """Compute the conversion rate and mean days to conversion per traffic source."""
    metrics = aliased_exprs(
        **_CONVERSION, mean_days_to_win="avg(days) FILTER (WHERE days >= 0)"
    )
    return lead_outcomes(marketing).groupBy("origin").agg(*metrics)


def time_to_convert(marketing: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile days to conversion by segment and lead type."""
    group_cols = ["business_segment", "lead_type"]
    counts = (
        marketing.withColumn("days", calendar_days("first_contact_date", "won_date"))
        .filter("days >= 0")
        .distinct()
        .groupBy(*group_cols, "days")
        .agg(*aliased_exprs(n="count(*)"))
    )
    return (
        running_counts(counts, group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            *aliased_exprs(n_deals="sum(n)", mean_days="sum(days * n) / sum(n)"),
            quantile("days", 50).alias("median_days"),
            quantile("days", 90).alias("p90_days"),
        )
    )


def cohort_conversion(marketing: DataFrame) -> DataFrame:
    """Compute cumulative conversion per monthly lead cohort, by months since first contact."""
    months_to_win = calendar_months("first_contact_date", "won_date")
    # Every lead counts as contacted in month 0, and as won in the month of its deal.
    cohort_counts = (
        lead_outcomes(marketing)
        .filter("first_contact_date IS NOT NULL")
        .select(
            month_start("first_contact_date").alias("cohort_month"),
            F.when(F.expr("days >= 0"), months_to_win).alias("won_in"),
        )
        .selectExpr(
            "cohort_month",
            "stack(2, 0L, 1, 0, won_in, 0, 1) AS (month_number, contacted, won)",
        )
        .filter("month_number IS NOT NULL")
        .groupBy("cohort_month", "month_number")
        .agg(*aliased_exprs(contacted="sum(contacted)", n_won="sum(won)"))
    )
    cumulative_window = "OVER (PARTITION BY cohort_month ORDER BY month_number)"
    return cohort_counts.selectExpr(
        "cohort_month",
        "month_number",
        f"sum(contacted) {cumulative_window} AS n_leads",
        "n_won",
        f"sum(n_won) {cumulative_window} / sum(contacted) {cumulative_window} AS cumulative_conversion",
    )


def top_landing_pages(marketing: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each source's ``top_n`` landing pages by leads won, breaking ties by fewest leads."""
    rank_sql = "row_number() OVER (PARTITION BY origin ORDER BY n_won DESC, n_leads, landing_page_id)"
    return (
        lead_outcomes(marketing)
        .filter("landing_page_id IS NOT NULL")
        .groupBy("origin", "landing_page_id")
        .agg(*aliased_exprs(**_CONVERSION))
        .selectExpr("origin", f"{rank_sql} AS rank", "landing_page_id", *_CONVERSION)
        .filter(f"rank <= {top_n}")
    )


def lead_to_repeat_funnel(
    marketing: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count each source's leads that reached a deal, an order, a delivery and a repeat purchase.

    A repeat purchase is a customer's second order from the lead's sellers after a delivered first
    one. Many leads may share a large seller, so joining leads to orders would fan out. Instead,
    each seller is aggregated to the latest date of each milestone, which is compared with the
    deal's won date.
    """
    deals = (
        marketing.filter("won_date IS NOT NULL AND seller_id IS NOT NULL")
        .groupBy("mql_id", "seller_id")
        .agg(*aliased_exprs(won_date="min(won_date)"))
    )
    deals = materialize_to_parquet(deals)
    visits = materialize_to_parquet(_seller_purchase_days(deals, items, orders))
    milestones = skew_aware_join(
        deals, _seller_milestones(visits), "seller_id", "inner"
    )
    deals_with_orders = materialize(milestones.filter("last_day >= won_date"))
    lead_steps = deals_with_orders.selectExpr(
        "mql_id",
        "CASE WHEN last_repeated_day >= won_date THEN 4"
        " WHEN last_delivered_day >= won_date THEN 3 ELSE 2 END AS step",
    )
    candidate_leads = _undecided_leads(deals_with_orders)
    if not candidate_leads.isEmpty():
        candidate_deals = materialize(
            skew_aware_join(deals_with_orders, candidate_leads, "mql_id", "inner")
        )
        cross_seller_repeats = _repeats_across_sellers(candidate_deals, visits)
        lead_steps = lead_steps.union(cross_seller_repeats.selectExpr("mql_id", "4"))
    return (
        marketing.selectExpr("mql_id", "origin", "int(won_date IS NOT NULL) AS step")
        .unionByName(lead_steps, allowMissingColumns=True)
        .groupBy("mql_id")
        .agg(*aliased_exprs(origin="max(origin)", step="max(step)"))
        .groupBy("origin")
        .agg(
            *aliased_exprs(
                n_leads="count(*)",
                n_won="count_if(step >= 1)",
                n_with_order="count_if(step >= 2)",
                n_with_delivery="count_if(step >= 3)",
                n_with_repeat="count_if(step >= 4)",
            )
        )
    )


def _seller_purchase_days(
    deals: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return visits: one row per seller in ``deals``, customer and purchase date."""
    seller_items = skew_aware_join(
        items, deals.select("seller_id").distinct(), "seller_id", "left_semi"
    )
    return (
        skew_aware_join(
            seller_items, dated_orders(orders), "order_id", "inner", like=items
        )
        .groupBy("seller_id", PERSON_KEY, *aliased_exprs(day=f"date({PURCHASED})"))
        .agg(
            *aliased_exprs(
                first_delivered=f"min({PURCHASED}) FILTER (WHERE {DELIVERED} IS NOT NULL)",
                last_purchase=f"max({PURCHASED})",
            )
        )
    )


def _seller_milestones(visits: DataFrame) -> DataFrame:
    """Find each seller's latest purchase date for any order, a delivered one and one with a repeat."""
    has_repeat_purchase = (
        f"{PERSON_KEY} IS NOT NULL"
        f" AND first_delivered < max(last_purchase) OVER (PARTITION BY seller_id, {PERSON_KEY})"
    )
    return (
        visits.withColumn("came_back", F.expr(has_repeat_purchase))
        .groupBy("seller_id")
        .agg(
            *aliased_exprs(
                n_visits="count(*)",
                last_day="max(day)",
                last_delivered_day="date(max(first_delivered))",
                last_repeated_day="max(day) FILTER (WHERE came_back)",
            )
        )
    )


def _undecided_leads(deals_with_orders: DataFrame) -> DataFrame:
    """Find multi-seller leads with no same-seller repeat purchase, and each lead's largest seller.

    ``by_pairs`` selects the pairwise strategy when a lead has no more seller pairs than visits to
    its smaller sellers.
    """
    return (
        deals_with_orders.groupBy("mql_id")
        .agg(
            *aliased_exprs(
                largest="max(struct(n_visits, seller_id)).seller_id",
                by_pairs="count(*) / 2 * (count(*) - 1) <= sum(n_visits) - max(n_visits)",
                undecided="count(*) > 1 AND count_if(last_repeated_day >= won_date) = 0",
            )
        )
        .filter("undecided")
    )


def _repeats_across_sellers(deals: DataFrame, visits: DataFrame) -> DataFrame:
    """Find leads with a repeat purchase that spans two of their sellers.

    Only customers who bought from at least two sellers in ``visits`` can qualify.
    """
    identified_visits = visits.filter(f"{PERSON_KEY} IS NOT NULL")
    has_multiple_sellers = aliased_exprs(several="min(seller_id) != max(seller_id)")
    multi_seller_customers = (
        identified_visits.groupBy(PERSON_KEY)
        .agg(*has_multiple_sellers)
        .filter("several")
    )
    visits = materialize_to_parquet(
        skew_aware_join(
            identified_visits, multi_seller_customers, PERSON_KEY, "left_semi"
        )
    )
    pairwise_repeats = _repeats_by_seller_pair(deals.filter("by_pairs"), visits)
    return pairwise_repeats.union(
        _repeats_by_lead(deals.filter("NOT by_pairs"), visits)
    )


def _repeats_by_seller_pair(deals: DataFrame, visits: DataFrame) -> DataFrame:
    """Find leads with cross-seller repeats, evaluating each distinct seller pair only once."""
    small_side, large_side = (
        deals.selectExpr("mql_id", f"struct(n_visits, seller_id, won_date) AS {side}")
        for side in ("small", "large")
    )
    lead_pairs = materialize(
        small_side.join(large_side, "mql_id")
        .filter("small < large")
        .selectExpr("*", "array(small.seller_id, large.seller_id) AS pair")
    )
    transitions = moves_between_sellers(lead_pairs.select("pair").distinct(), visits)
    # Pre-aggregate to one transition per pair and calendar day before joining to the leads.
    transition_dates = (
        transitions.groupBy("pair", "small_day")
        .agg(*aliased_exprs(large_day="max(large_day)"))
        .groupBy("pair")
        .agg(*aliased_exprs(days="collect_list(struct(small_day, large_day))"))
    )
    has_repeat_since_won = "exists(days, d -> d.small_day >= small.won_date AND d.large_day >= large.won_date)"
    return (
        skew_aware_join(lead_pairs, transition_dates, "pair", "inner")
        .filter(has_repeat_since_won)
        .select("mql_id")
    )


def moves_between_sellers(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the dates of each customer's latest transition per seller ``pair`` and direction."""
    purchase_history = visits.groupBy("seller_id", PERSON_KEY).agg(
        *aliased_exprs(
            own="struct(collect_list(first_delivered) AS times, max(last_purchase) AS last)"
        )
    )
    small_side = purchase_history.withColumnRenamed("own", "small")
    large_side = purchase_history.withColumnRenamed("own", "large")
    pairs_by_small_seller = pairs.selectExpr("pair", "pair[0] AS seller_id")

    def build_prior_purchase_date_sql(from_side: str, to_side: str) -> str:
        return (
            f"date(array_max(filter({from_side}.times, time -> time < {to_side}.last)))"
        )

    return (
        skew_aware_join(
            small_side, pairs_by_small_seller, "seller_id", "inner", like=visits
        )
        .withColumn("seller_id", F.expr("pair[1]"))
        .join(large_side, ["seller_id", PERSON_KEY])
        .selectExpr(
            "pair",
            f"stack(2, {build_prior_purchase_date_sql('small', 'large')}, date(large.last),"
            f" date(small.last), {build_prior_purchase_date_sql('large', 'small')}) AS (small_day, large_day)",
        )
        .dropna()
    )


def _repeats_by_lead(deals: DataFrame, visits: DataFrame) -> DataFrame:
    """Find repeats per lead, looking up only its smaller sellers' customers at its largest seller."""
    purchase_range_aggs = aliased_exprs(
        first_delivered="min(first_delivered)", last_purchase="max(last_purchase)"
    )
    smaller_seller_purchases = (
        skew_aware_join(
            visits, deals.filter("seller_id != largest"), "seller_id", "inner"
        )
        .filter("day >= won_date")
        .groupBy("mql_id", PERSON_KEY)
        .agg(*purchase_range_aggs)
    )
    largest_seller_deals = deals.filter("seller_id = largest")
    largest_seller_purchases = (
        skew_aware_join(
            smaller_seller_purchases.select("mql_id", PERSON_KEY),
            largest_seller_deals,
            "mql_id",
            like=deals,
        )
        .join(visits, ["seller_id", PERSON_KEY])
        .filter("day >= won_date")
        .select(*smaller_seller_purchases.columns)
    )
    return (
        smaller_seller_purchases.union(largest_seller_purchases)
        .groupBy("mql_id", PERSON_KEY)
        .agg(*purchase_range_aggs)
        .filter("first_delivered < last_purchase")
        .select("mql_id")
    )
