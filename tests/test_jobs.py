"""End-to-end tests for the batch jobs, using a small synthetic marketplace dataset."""

import csv
from datetime import date, datetime
from unittest.mock import patch

import pytest

from orderlens import cli
from orderlens.operators import sentiment
from orderlens.operators.scorers import BatchScorer
from orderlens.plans import (
    dashboard,
    order_changes,
    segmentation_report,
    sentiment_report,
    warehouse_load,
)
from orderlens.plans.rescoring import ScoredReviews
from orderlens.plans.workflow import Workflow
from orderlens.queries import sentiment as sentiment_queries
from orderlens.queries.inputs import load_order_details
from orderlens.queries.sentiment_sql import REVIEWS_WITH_SENTIMENT_SQL
from orderlens.queries.warehouse import fact_orders
from orderlens.queries.warehouse_sql import (
    REFUSED_ORDER_CHANGES_SQL,
    UPSERT_ORDER_UPDATES_SQL,
)
from orderlens.schemas import (
    COMMENT_COL,
    DELIVERED,
    EXPORT_SCHEMAS,
    PURCHASED,
    RESULT_SCHEMAS,
)
from orderlens.sources.exports import CsvExports, read_export
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.results import ResultFolder
from orderlens.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    create_order_fact_df,
    create_df,
    run_duckdb_sql,
    to_sorted_rows,
)

COMPLAINTS = (
    'entrega "ruim",\r\natraso',
    "caixa ruim amassada",
    "loja ruim sem resposta",
)


def build_marketplace_tables() -> dict[str, list[dict]]:
    comments = [*COMPLAINTS * 20, "bom", "NA"]
    ids = range(len(comments))
    return {
        "raw_orders": [
            {
                "order_id": f"o{i}",
                "customer_id": f"c{i}" if i else None,
                PURCHASED: f"2022-0{1 + i % 2}-{1 + i % 28:02d}",
                DELIVERED: "2022-03-01" if i % 2 else "sem data",
            }
            for i in ids
        ],
        "raw_customers": [{"customer_id": f"c{i}"} for i in (*ids, 0)],
        "raw_payments": [{"order_id": f"o{i}", "payment_value": i} for i in ids],
        "raw_reviews": [
            {
                "review_id": "r",
                "order_id": f"o{i}",
                "review_score": 1.0,
                COMMENT_COL: comments[i],
            }
            for i in ids
        ],
        "raw_order_items": [],
        "raw_products": [{"product_id": "i", "product_photos_qty": 2.0}],
        "raw_sellers": [{"seller_id": "s"}],
        "category_translation": [],
        "sentiment_lexicon": [
            {"word": "ruim", "polarity": -1},
            {"word": "bom", "polarity": 1},
        ],
    }


def write_csv_exports(spark, output_dir, tables) -> CsvExports:
    """Write CSV exports with an extra leading column and the schema columns in reverse order."""
    output_dir.mkdir()
    for name, records in tables.items():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, ["extra", *reversed(EXPORT_SCHEMAS[name])])
            writer.writeheader()
            writer.writerows(records)
    return CsvExports(spark, str(output_dir))


def test_error_identifies_missing_export(spark, tmp_path):
    write_csv_exports(spark, tmp_path / "raw", build_marketplace_tables())
    renamed_exports = CsvExports(
        spark, tmp_path / "raw", {"raw_order_items": "units.csv"}
    )
    with pytest.raises(FileNotFoundError, match="units.csv"):
        warehouse_load.run(renamed_exports, Warehouse(spark, tmp_path / "warehouse"))


def test_load_replaces_tables_only_when_validation_passes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    tables = build_marketplace_tables()
    warehouse.replace(
        {
            "fact_orders": create_order_fact_df(
                spark, [{"order_id": "from an earlier load"}]
            )
        }
    )
    tables["raw_leads"] = [{"mql_id": "m"}]
    assert warehouse_load.run(
        write_csv_exports(spark, tmp_path / "good", tables), warehouse
    ).accepted

    tables["raw_orders"] += [
        {"order_id": "NA"},
        {"order_id": "new", "customer_id": "stranger"},
    ]
    tables["raw_sellers"] += [{"seller_id": "s", "seller_city": "Natal"}]
    tables["raw_deals"] = [{"mql_id": "m"}] * 2
    load_result = warehouse_load.run(
        write_csv_exports(spark, tmp_path / "bad", tables), warehouse
    )
    assert not load_result.accepted
    assert to_sorted_rows(load_result.summary()) == [
        ("dim_customer", 62, 0, 0, 62),
        ("dim_date", 0, 0, 0, 0),
        ("dim_product", 1, 0, 0, 1),
        ("dim_seller", 2, 2, 0, 1),
        ("fact_marketing_funnel", 2, 2, 0, 0),
        ("fact_orders", 64, 1, 1, 62),
    ]


def test_load_parses_timestamps_with_configured_format(spark, tmp_path):
    order = {"order_id": "o", PURCHASED: "31/12/2021 18:40", DELIVERED: "2022-01-05"}
    write_csv_exports(
        spark, tmp_path / "raw", build_marketplace_tables() | {"raw_orders": [order]}
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("raw", "warehouse", "results")
    ]
    format_args = ["--time-format=dd/MM/yyyy HH:mm", "--single-line", "raw_orders"]
    assert cli.main(["run", "--only=build_warehouse", *path_args, *format_args]) == 0
    orders_df = Warehouse(spark, tmp_path / "warehouse").table("fact_orders")
    assert to_sorted_rows(orders_df.select(PURCHASED, DELIVERED)) == [
        (datetime(2021, 12, 31, 18, 40), None)
    ]


def test_rejected_load_skips_downstream_stages(spark, tmp_path):
    write_csv_exports(
        spark, tmp_path / "raw", build_marketplace_tables() | {"raw_customers": []}
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("raw", "warehouse", "results")
    ]
    assert cli.main(["run", *path_args]) == 1
    assert [path.name for path in (tmp_path / "results").iterdir()] == ["progress"]


def test_workflow_resumes_from_failed_stage_and_populates_dashboard(spark, tmp_path):
    exports = write_csv_exports(spark, tmp_path / "raw", build_marketplace_tables())
    results = ResultFolder(spark, tmp_path / "results")
    workflow = Workflow(exports, Warehouse(spark, tmp_path / "warehouse"), results)
    assert {row[2:] for row in to_sorted_rows(dashboard.build_feed(results))} == {
        ("missing", None)
    }

    assert workflow.run(stop_after="build_warehouse")
    with patch.object(sentiment_report, "run", side_effect=OSError), pytest.raises(
        OSError
    ):
        workflow.run()
    assert not list(tmp_path.glob("results/*.csv"))
    assert workflow.run()
    assert len(list(tmp_path.glob("results/*.csv"))) == 8
    assert {
        output: (run_no, size)
        for output, _, run_no, size in workflow.outputs().collect()
    } == {
        "dim_customer": (1, 62),
        "dim_product": (1, 1),
        "dim_seller": (1, 1),
        "dim_date": (1, 0),
        "fact_orders": (1, 62),
        "fact_marketing_funnel": (1, 0),
        "funnel_stage_counts": (2, 1),
        "delivery_days_by_review_score": (2, 1),
        "cohort_retention_raw": (2, 2),
        "reviews_with_sentiment": (3, 61),
        "negative_review_topics": (3, 60),
        "customer_rfm_segments": (3, 61),
        "segment_profiles": (3, 61),
        "segment_sentiment_crosstab": (3, None),
    }

    feed = dashboard.build_feed(results).toPandas().sort_values("position")
    panels = {
        panel: dict(zip(rows.label, rows.value))
        for panel, rows in feed.groupby("panel")
    }
    assert list(panels["funnel"].values()) == [62, 0, 0, 31, 62]
    assert panels["sentiment"] == {"negative": 60 / 61, "positive": 1 / 61}
    assert panels["agreement"] == {"agreement": 60 / 61}
    assert list(panels["topics"].values()) == [20, 20, 20]
    assert (
        sum(panels["segments"][f"segment {i} customer_count"] for i in range(4)) == 61
    )
    assert panels["segment_sentiment"]["segment 0 neutral"] == 0
    examples = (
        results.read("negative_review_topics").select("representative_docs").collect()
    )
    assert sorted(docs for (docs,) in examples) == sorted([text] for text in COMPLAINTS)

    # Rescoring invalidates only the crosstab.
    with patch.object(sentiment_report, "run"), patch.object(
        segmentation_report, "run"
    ) as mock_segmentation:
        assert workflow.run_stage("sentiment_report") and not mock_segmentation.called
        assert workflow.run() and workflow.run() and mock_segmentation.call_count == 1


def test_rerun_drops_stale_results_it_cannot_rebuild(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "w")
    results = ResultFolder(spark, tmp_path / "r")
    warehouse.replace(
        {
            "fact_orders": create_order_fact_df(
                spark, [{COMMENT_COL: "hm", "review_score": 1}]
            )
        }
    )
    for stale_name in (sentiment_report.TOPICS, segmentation_report.CROSSTAB):
        results.write(stale_name, create_df(spark, RESULT_SCHEMAS[stale_name], [{}]))

    segmentation_report.run(warehouse, results)
    assert results.read_optional(segmentation_report.CROSSTAB) is None
    negative_scorer = BatchScorer(lambda: lambda texts: [("2 stars", 0.6)] * len(texts))
    report = sentiment_report.run(warehouse, results, negative_scorer)
    assert (report.n_reviews, report.agreement) == (1, 1.0)
    assert results.read_optional(sentiment_report.TOPICS) is None


def test_scored_reviews_round_trip_through_csv(spark, awkward_dir):
    report = sentiment_queries.sentiment_report(spark, awkward_dir).toArrow()
    assert_tables_equal(
        report.drop_columns("topic"),
        run_duckdb_sql(awkward_dir, REVIEWS_WITH_SENTIMENT_SQL),
    )
    for label, topic in to_sorted_rows(report.select(["model_sentiment", "topic"])):
        assert (topic is not None) == (label == "negative")


def test_append_writes_only_accepted_exports_to_fact_table(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(
        {"fact_orders": create_order_fact_df(spark, [{"order_id": "o1"}])}
    )
    for _ in range(2):
        assert (
            cli.main(["append", f"--data={awkward_dir}", f"--warehouse={tmp_path}"])
            == 1
        )
        stored_ids = to_sorted_rows(warehouse.table("fact_orders").select("order_id"))
        assert stored_ids == [("n1",), ("n2",), ("n3",), ("o1",)]


def test_merge_handles_failure_late_export_and_replay(spark, awkward_dir, tmp_path):
    updates_df = read_export(spark, awkward_dir, "order_updates")
    details = load_order_details(spark, awkward_dir)
    store = order_changes.CurrentOrders(spark, tmp_path)
    store.initialise(fact_orders(spark, awkward_dir))
    original_merge = KeyedTable.merge

    def fail_merge_on_jan_10(table, df, tag):
        if tag.startswith("2023-01-10"):
            raise OSError
        original_merge(table, df, tag=tag)

    with patch.object(KeyedTable, "merge", fail_merge_on_jan_10), pytest.raises(
        OSError
    ):
        store.merge(updates_df.where("export_date != '2023-01-04'"), details)

    restarted_store = order_changes.CurrentOrders(spark, tmp_path)
    restarted_store.initialise(create_order_fact_df(spark, []))
    assert restarted_store.merge(updates_df, details) == [
        date(2023, 1, day) for day in (4, 10, 11, 12, 13)
    ]
    assert restarted_store.merge(updates_df, details) == []
    assert_tables_equal(
        restarted_store.read(), run_duckdb_sql(awkward_dir, UPSERT_ORDER_UPDATES_SQL)
    )
    assert_tables_equal(
        restarted_store.refused(),
        run_duckdb_sql(awkward_dir, REFUSED_ORDER_CHANGES_SQL),
    )


def test_merge_applies_late_arriving_rows_from_already_merged_export(
    spark, awkward_dir, tmp_path
):
    updates_df = read_export(spark, awkward_dir, "order_updates")
    details = load_order_details(spark, awkward_dir)
    store = order_changes.CurrentOrders(spark, tmp_path)
    store.initialise(fact_orders(spark, awkward_dir))
    assert set(store.merge(updates_df.where("update_id % 2 = 0"), details)) & set(
        store.merge(updates_df, details)
    )
    assert_tables_equal(
        store.read(), run_duckdb_sql(awkward_dir, UPSERT_ORDER_UPDATES_SQL)
    )
    assert_tables_equal(
        store.refused(), run_duckdb_sql(awkward_dir, REFUSED_ORDER_CHANGES_SQL)
    )


def test_refresh_scores_only_new_and_changed_texts(spark, tmp_path):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(texts):
        scored_count.add(len(texts))
        return [(f"{len(text)} stars", 0.5) for text in texts]

    def create_orders_df(**reviews):
        records = [
            {"order_id": order_id, COMMENT_COL: text, "review_score": score}
            for order_id, (text, score) in reviews.items()
        ]
        return create_order_fact_df(spark, records)

    scorer = BatchScorer(lambda: predict)
    store = ScoredReviews(spark, tmp_path, scorer)
    store.rebuild(
        create_orders_df(
            same=("ab", 1), rerated=("ab", 1), edited=("ab", 1), blanked=("ab", 1)
        )
    )
    updated_df = create_orders_df(
        same=("ab", 1),
        rerated=("ab", 5),
        edited=("ab ", 1),
        blanked=(" ", 1),
        new=("abcd", None),
    )
    scored_count.value = 0
    assert [row[:5] for row in to_sorted_rows(store.refresh(updated_df))] == [
        ("blanked", "removed", 2, None, None),
        ("edited", "rescored", 2, 1, 3),
        ("new", "added", None, None, 4),
        ("rerated", "kept", 2, 5, 2),
        ("same", "kept", 2, 1, 2),
    ]
    assert scored_count.value == 2
    assert_tables_equal(store.read(), sentiment.score_reviews(updated_df, scorer))
