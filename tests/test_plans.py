"""Tests for query plan properties that affect performance at scale but not results."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from orderlens.operators import leads, star_schema, topics
from orderlens.operators.joins import build_key_filter, skew_aware_join
from orderlens.operators.skew import ROW_THRESHOLD_CONF_KEY
from orderlens.queries import funnel, retention, sentiment
from orderlens.queries.inputs import load_orders
from orderlens.schemas import (
    COMMENT_COL,
    DELIVERED,
    EXPORT_SCHEMAS,
    PERSON_KEY,
    PURCHASED,
)
from tests.support import executed_plans, create_order_fact_df, to_sorted_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    """Return a session that plans queries on small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_aware_join_spreads_hot_and_null_keys_across_partitions(large, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    skewed_df = large.range(0, 180_000, 1, 12).selectExpr(key_expr)
    lookup_df = large.range(90_000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_aware_join(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert get_max_partition_size(joined_df) < 45_000
    checksum = ("count(*)", "sum(hash(*))")
    assert (
        joined_df.selectExpr(*checksum).first()
        == expected_df.selectExpr(*checksum).first()
    )


def test_selecting_customer_id_prunes_unused_joins(large, awkward_dir):
    orders_df = load_orders(large, awkward_dir, payments=True, reviews=True)
    assert "Join" not in get_physical_plan(orders_df.select("customer_id"))


def test_marketing_funnel_spreads_hot_lead_deals_across_partitions(large):
    def generate_export_df(table_name, key_expr):
        filler_columns = (
            f"'x' AS {column}"
            for column in EXPORT_SCHEMAS[table_name]
            if column != "mql_id"
        )
        return large.range(0, 180_000, 1, 12).selectExpr(
            f"string({key_expr}) AS mql_id", *filler_columns
        )

    leads_df = generate_export_df("raw_leads", "id")
    deals_df = generate_export_df("raw_deals", "if(id % 3 = 0, 0, id)")
    assert (
        get_max_partition_size(star_schema.fact_marketing_funnel(leads_df, deals_df))
        < 45_000
    )


def test_key_filter_broadcasts_only_within_row_limit(large):
    df = large.range(5).selectExpr("string(id) AS key")
    keys_df = df.filter("key < '2'")
    filtered_df = build_key_filter(keys_df, max_rows=2)(df, "key")
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df) and to_sorted_rows(
        filtered_df
    ) == [("0",), ("1",)]
    assert build_key_filter(keys_df, max_rows=1)(df, "key") is df


def test_funnel_prunes_review_text_column(large, awkward_dir):
    assert COMMENT_COL not in get_physical_plan(
        funnel.funnel_stage_counts(large, awkward_dir)
    )


def test_reviews_are_tokenized_once_and_scored_without_extra_shuffle(
    large, awkward_dir
):
    plan = get_physical_plan(sentiment.negative_reviews(large, awkward_dir))
    assert plan.count("regexp_extract_all") == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "order_id",
        "order_id",
    ]


def test_approx_cohort_retention_shuffles_by_person_once(large, awkward_dir):
    plan = get_physical_plan(retention.approx_cohort_retention(large, awkward_dir))
    assert (
        plan.count(f"Exchange hashpartitioning({PERSON_KEY}") == 1
        and "Window" not in plan
    )


def test_orders_with_cohort_joins_customers_once(large, awkward_dir):
    with executed_plans(large) as plans:
        retention.orders_with_cohort(large, awkward_dir).collect()
    assert sum("raw_customers" in plan for plan in plans) == 1


def test_fit_topics_reads_and_tokenizes_comments_once(large):
    large.conf.set("spark.sql.shuffle.partitions", "2")
    reviews_df = create_order_fact_df(
        large, [{COMMENT_COL: f"ruim t{i % 5} w{i % 7}"} for i in range(70)]
    ).repartition(2)
    with executed_plans(large) as plans:
        topics.fit_topics(reviews_df)
    assert sum("regexp_extract_all" in plan for plan in plans) == 1
    assert sum(COMMENT_COL in plan for plan in plans) == 1


def test_leads_sharing_two_large_sellers_do_not_cause_join_explosion(large):
    large.conf.set(ROW_THRESHOLD_CONF_KEY, "100")
    n_leads, n_persons = 400, 8000
    marketing_df = large.range(2 * n_leads).selectExpr(
        "string(id DIV 2) AS mql_id",
        "'paid' AS origin",
        "string(id % 2) AS seller_id",
        "if(id < 200, DATE '2022-01-01', DATE '2022-01-02') AS won_date",
    )
    orders_df = large.range(2 * n_persons).selectExpr(
        "string(id) AS order_id",
        "string(id % 2) AS seller_id",
        f"string(id DIV 2) AS {PERSON_KEY}",
        f"make_timestamp_ntz(2022, 1, int(1 + id % 2), 9, 0, 0) AS {PURCHASED}",
        f"{PURCHASED} AS {DELIVERED}",
    )
    items_df = orders_df.select("order_id", "seller_id")
    find_transitions = leads.moves_between_sellers
    transition_dfs = []

    def capture_transitions(*dfs):
        transition_dfs.append(find_transitions(*dfs))
        return transition_dfs[-1]

    with patch.object(leads, "moves_between_sellers", capture_transitions):
        counts_df = leads.lead_to_repeat_funnel(
            marketing_df, items_df, orders_df.drop("seller_id")
        )
    assert to_sorted_rows(counts_df) == [("paid", 400, 400, 400, 400, 100)]
    assert (
        transition_dfs[0].count() == n_persons
        and get_max_partition_size(transition_dfs[0]) < n_persons / 10
    )
    assert "salt" in get_physical_plan(transition_dfs[0])
