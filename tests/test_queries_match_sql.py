"""Check that every query with reference SQL matches it on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.operators.skew import ROW_THRESHOLD_CONF_KEY
from orderlens.queries.catalog import all_queries, duckdb_sql
from tests.support import (
    assert_tables_equal,
    executed_plans,
    run_duckdb_sql,
    get_sample_data_dir,
)

QUERIES = {name: query for name, query in all_queries().items() if duckdb_sql(query)}
PYTHON_UDF_QUERIES = {"score_texts"}
SKEW_RESISTANT_QUERIES = (
    "fact_marketing_funnel",
    "fact_order_items",
    "translate_categories",
    "refused_order_changes",
    "funnel_by_state_month",
    "seller_scorecard",
    "category_scorecard",
    "orders_with_cohort",
    "repeat_purchases",
    "lead_to_repeat_funnel",
    "rfm_features_by_person",
)
CASES = [(data, name) for data in ("sample", "awkward", "empty") for name in QUERIES]
CASES += [("as_if_large", name) for name in SKEW_RESISTANT_QUERIES]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
        "as_if_large": awkward_dir,
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases concurrently, each in its own session to isolate temporary views."""

    def run_query(data, name):
        session = spark.newSession()
        if data == "as_if_large":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            session.conf.set(ROW_THRESHOLD_CONF_KEY, "5")
        with executed_plans(session) as plans:
            result_table = QUERIES[name](session, folders[data]).toArrow()
        return result_table, "\n".join(plans)

    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, name", CASES)
def test_query_matches_reference_sql_and_avoids_expensive_operators(
    runs, folders, data, name
):
    result_table, plan = runs[data, name].result()
    assert_tables_equal(
        result_table, run_duckdb_sql(folders[data], duckdb_sql(QUERIES[name]))
    )
    assert result_table.num_rows > 0 or data == "empty"
    assert plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan or name in PYTHON_UDF_QUERIES
