import pyarrow.parquet as pq
import pytest

from orderlens import cli
from orderlens.queries.catalog import all_queries, duckdb_sql
from orderlens.queries.inputs import create_temp_warehouse
from orderlens.queries.sentiment import reviews_with_sentiment
from orderlens.queries.warehouse import dim_customer
from orderlens.queries.warehouse_sql import DIM_SELLER_SQL
from orderlens.schemas import RESULT_SCHEMAS
from orderlens.sources.csv_files import read_written_csv
from orderlens.sources.results import ResultFolder
from orderlens.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    create_order_fact_df,
    run_duckdb_sql,
    write_export,
)
from tests.tiny_models import write_model


def test_list_shows_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    path_args = [f"--data={awkward_dir}", f"--output={tmp_path}/out"]
    assert cli.main(["query", "dim_seller", *path_args]) == 0
    assert_tables_equal(
        pq.read_table(tmp_path / "out"), run_duckdb_sql(awkward_dir, DIM_SELLER_SQL)
    )


def test_published_upserts_are_queryable(spark, awkward_dir, tmp_path, capsys):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.create()
    warehouse.replace(
        {"fact_orders": create_order_fact_df(spark, [{"order_id": "n0"}])}
    )
    warehouse_arg = f"--warehouse={warehouse.location}"
    store_arg = f"--store={tmp_path}/store"
    assert (
        cli.main(
            ["upsert", f"--data={awkward_dir}", warehouse_arg, store_arg, "--publish"]
        )
        == 0
    )
    statement = "SELECT sort_array(collect_list(order_id)) FROM fact_orders WHERE order_id < 'o'"
    assert cli.main(["sql", warehouse_arg, statement]) == 0
    assert "[n0, n1, n2, n3]" in capsys.readouterr().out


def test_synthesis_is_published_from_stored_results(spark, awkward_dir, tmp_path):
    results = ResultFolder(spark, tmp_path)
    customers_df = dim_customer(spark, awkward_dir)
    warehouse = create_temp_warehouse(spark, awkward_dir, dim_customer=customers_df)
    results.write("reviews_with_sentiment", reviews_with_sentiment(spark, awkward_dir))
    results_arg = f"--results={tmp_path}"
    assert (
        cli.main(["synthesize", f"--warehouse={warehouse.location}", results_arg]) == 0
    )
    assert cli.main(["publish", results_arg]) == 0
    for name in ("repeat_purchase_by_theme", "complaints_by_funnel_exit"):
        published_df = read_written_csv(
            spark, results.published_path(name), RESULT_SCHEMAS[name]
        )
        assert_tables_equal(
            published_df, run_duckdb_sql(awkward_dir, duckdb_sql(all_queries()[name]))
        )


def test_rescore_starts_from_empty_store(spark, awkward_dir, tmp_path, capsys):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.replace(
        {
            "fact_orders": create_order_fact_df(
                spark, [{"review_comment_message": "bom"}]
            )
        }
    )
    input_args = [f"--data={awkward_dir}", f"--warehouse={warehouse.location}"]
    for action in ("added", "kept"):
        assert cli.main(["rescore", *input_args, f"--store={tmp_path}/store"]) == 0
        assert action in capsys.readouterr().out


def test_onnx_model_overrides_lexicon(spark, awkward_dir, tmp_path, capsys):
    pytest.importorskip("onnxruntime")
    model_dir = write_model(tmp_path, {"bom": [3, 0, 0, 0, 0]}, classifier=True)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.replace(
        {
            "fact_orders": create_order_fact_df(
                spark, [{"review_comment_message": "bom"}]
            )
        }
    )
    input_args = [
        f"--data={awkward_dir}",
        f"--warehouse={warehouse.location}",
        f"--onnx-model={model_dir}",
    ]
    assert cli.main(["rescore", *input_args, f"--store={tmp_path}/store"]) == 0
    assert "negative" in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(
    spark, awkward_dir, tmp_path, capsys
):
    review = {"review_id": "r", "order_id": "o", "review_comment_message": "ruim"}
    write_export(tmp_path / "raw_reviews" / "0.parquet", "raw_reviews", [review])
    path_args = [
        f"--data={awkward_dir}",
        f"--landing={tmp_path}",
        f"--store={tmp_path}/store",
    ]
    assert cli.main(["stream", "latest_review", *path_args]) == 0
    assert "negative" in capsys.readouterr().out


@pytest.mark.parametrize(
    "window, label", [([], "negative"), (["--max-tokens=512"], "neutral")]
)
@pytest.mark.parametrize("job", ["rescore", "latest_review", "daily_sentiment"])
def test_reviews_are_truncated_only_when_max_tokens_is_set(
    spark, awkward_dir, tmp_path, capsys, job, window, label
):
    # Synthetic review whose only negative word comes after the first 512 tokens.
    review = {"order_id": "o", "review_comment_message": "xx " * 512 + "ruim"}
    if job == "rescore":
        warehouse = Warehouse(spark, tmp_path / "warehouse")
        warehouse.replace({"fact_orders": create_order_fact_df(spark, [review])})
        command = [job, f"--warehouse={warehouse.location}"]
    else:
        review |= {"review_id": "r", "review_answer_timestamp": "2022-01-01 10:00:00"}
        write_export(tmp_path / "raw_reviews" / "0.parquet", "raw_reviews", [review])
        command = ["stream", job, f"--landing={tmp_path}"]
    assert (
        cli.main(
            [*command, f"--data={awkward_dir}", f"--store={tmp_path}/store", *window]
        )
        == 0
    )
    lines = capsys.readouterr().out.replace(" ", "").splitlines()
    output_row = dict(zip(*(line.split("|") for line in lines if line.startswith("|"))))
    assert (
        output_row[label] == "1"
        if job == "daily_sentiment"
        else output_row["model_sentiment"] == label
    )
