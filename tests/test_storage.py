from contextlib import suppress
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from orderlens.schemas import (
    FUNNEL_VIEW,
    RESULT_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    create_summary_df,
)
from orderlens.sources.files import HadoopFileSystem
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import checkpoint_folder
from orderlens.sources.versions import VersionedFolder
from orderlens.sources.warehouse import Warehouse
from tests.support import create_order_fact_df, create_df, to_sorted_rows

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def test_uncommitted_version_is_neither_read_nor_overwritten(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path / "table")
    assert folder.latest() is None
    with folder.add() as first_version:
        Path(first_version.path).mkdir(parents=True)
    with pytest.raises(RuntimeError), folder.add() as failed_version:
        Path(failed_version.path).mkdir()
        raise RuntimeError
    assert folder.latest() == first_version
    with folder.add() as retry_version:
        assert not Path(retry_version.path).exists()
    assert folder.versions() == [first_version, retry_version]
    assert folder.superseded() == [first_version.path, failed_version.path]


def test_summary_is_single_sorted_file_that_can_be_replaced_and_withdrawn(
    spark, tmp_path
):
    results = ResultFolder(spark, tmp_path)
    name = "cohort_retention_raw"
    assert results.read_optional(name) is None
    january = date(2022, 1, 1)
    rows = [(None, None, 1), (january, None, 2), (january, 10, 3), (january, 2, 4)]
    results.write(name, create_summary_df(spark, rows, RESULT_SCHEMAS[name]))
    (file,) = Path(results.path(name)).glob("*.csv")
    assert file.read_text().splitlines() == [
        "cohort_month,month_number,active_customers",
        "2022-01-01,2,4",
        "2022-01-01,10,3",
        "2022-01-01,,2",
        ",,1",
    ]
    results.write(name, create_summary_df(spark, rows[:1], RESULT_SCHEMAS[name]))
    assert to_sorted_rows(results.read(name)) == rows[:1]
    results.withdraw(name)
    with pytest.raises(FileNotFoundError, match=name):
        results.read(name)


def test_published_result_has_stable_path_and_changes_only_on_publish(spark, tmp_path):
    results = ResultFolder(spark, tmp_path)
    name = "delivery_days_by_review_score"

    def read_published_rows():
        files = tmp_path.glob(f"{name}.csv/*.csv")
        return [line for file in files for line in file.read_text().splitlines()[1:]]

    results.write(
        name, create_summary_df(spark, [(1, 20.5), (2, 15.0)], RESULT_SCHEMAS[name])
    )
    results.publish()
    results.write(name, create_summary_df(spark, [(5, 9.0)], RESULT_SCHEMAS[name]))
    with patch.object(HadoopFileSystem, "rename", side_effect=OSError), pytest.raises(
        OSError
    ):
        results.publish()
    assert read_published_rows() == ["1,20.5", "2,15.0"]
    for _ in range(2):
        results.publish()
        assert (
            read_published_rows() == ["5,9.0"]
            and len(list(tmp_path.glob("*/retired-*"))) == 1
        )
    results.withdraw(name)
    results.publish()
    assert not (tmp_path / f"{name}.csv").exists()


def test_catalog_stays_in_sync_with_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's a store")
    warehouse.create()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        assert spark.table(f"{warehouse.database}.{name}").dtypes == list(
            schema.items()
        )
    view_query = (
        f"SELECT order_id, stage_5_reviewed FROM {warehouse.database}.{FUNNEL_VIEW}"
    )
    assert to_sorted_rows(spark.sql(view_query)) == []

    warehouse.replace(
        {
            "fact_orders": create_order_fact_df(
                spark, [{"order_id": "a", "review_score": 1}]
            )
        }
    )
    assert to_sorted_rows(spark.sql(view_query)) == [("a", 1)]
    warehouse.append("fact_orders", create_order_fact_df(spark, [{"order_id": "b"}]))
    assert to_sorted_rows(spark.sql(view_query)) == [("a", 1), ("b", 0)]

    reopened = Warehouse(spark.newSession(), warehouse.location, "reopened")
    reopened.create()
    assert spark.table("reopened.fact_orders").count() == 2
    assert to_sorted_rows(
        reopened.sql(f"SELECT sum(stage_5_reviewed) FROM {FUNNEL_VIEW}")
    ) == [(1,)]


def test_no_table_is_replaced_if_any_write_fails(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace({"fact_orders": create_order_fact_df(spark, [{}])})
    sellers_df = create_df(spark, WAREHOUSE_SCHEMAS["dim_seller"], [{"seller_id": "s"}])
    failing_df = sellers_df.filter("raise_error('lost executor') IS NULL")
    with pytest.raises(Exception, match="lost executor"):
        warehouse.replace(
            {
                "fact_orders": create_order_fact_df(spark, [{}, {}]),
                "dim_seller": failing_df,
            }
        )
    assert warehouse.table("fact_orders").count() == 1


@pytest.mark.parametrize("files_before_crash", [0, 1, 2])
def test_commit_is_atomic_when_interrupted_by_crash(
    spark, tmp_path, files_before_crash
):
    warehouse = Warehouse(spark, tmp_path)
    original_create = HadoopFileSystem.create

    def build_tables(n_rows):
        sellers_df = create_df(spark, WAREHOUSE_SCHEMAS["dim_seller"], [{}] * n_rows)
        return {
            "fact_orders": create_order_fact_df(spark, [{}] * n_rows),
            "dim_seller": sellers_df,
        }

    def count_rows_after(operation, *args):
        remaining_writes = iter(range(files_before_crash))

        def create_or_crash(*create_args):
            if next(remaining_writes, None) is None:
                raise OSError("lost the machine")
            original_create(*create_args)

        with patch.object(HadoopFileSystem, "create", create_or_crash), suppress(
            OSError
        ):
            operation(*args)
        return [warehouse.table(name).count() for name in ("fact_orders", "dim_seller")]

    warehouse.replace(build_tables(1))
    should_commit = files_before_crash == 2
    assert count_rows_after(warehouse.replace, build_tables(2)) == (
        [2, 2] if should_commit else [1, 1]
    )
    counts_after_append = count_rows_after(
        warehouse.append, "fact_orders", create_order_fact_df(spark, [{}] * 3)
    )
    assert counts_after_append == ([5, 2] if should_commit else [1, 1])
    assert len(warehouse.superseded()) == (2 if should_commit else 3)


def test_keyed_table_lists_only_latest_generation(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "key", KEY_VALUE_SCHEMA)
    df = create_summary_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    for i in range(5):
        table.replace(df, f"copy{i}")
    with patch.object(
        HadoopFileSystem, "names", autospec=True, side_effect=HadoopFileSystem.names
    ) as listing_spy:
        table.merge(df, tag="change")
        assert table.last_tag() == "change" and to_sorted_rows(table.read()) == [
            ("a", 1)
        ]
    assert {Path(call.args[1]).name for call in listing_spy.call_args_list} == {
        "g000005"
    }

    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            df.repartition(2).filter("raise_error('lost executor') IS NULL"), "broken"
        )
    assert table.last_tag() == "change" and to_sorted_rows(table.read()) == [("a", 1)]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, tmp_path, "key", KEY_VALUE_SCHEMA, max_merges=3),
        {},
    )
    assert to_sorted_rows(table.read()) == []
    steps = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b"]),
        ({"b": None, "c": 3}, []),
        ({None: 4}, ["a", "never there"]),
        ({"a": 5}, [None]),
    ]
    for i, (upserts, deleted_keys) in enumerate(steps):
        deletes_df = create_summary_df(
            spark, [[key] for key in deleted_keys], {"key": "string"}
        )
        table.merge(
            create_summary_df(spark, upserts.items(), KEY_VALUE_SCHEMA),
            deletes_df,
            tag=f"step-{i}",
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert sorted(to_sorted_rows(table.read()), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert table.tags() == {f"step-{i}" for i in range(len(steps))}
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded()}
    assert (
        len(superseded_dirs) == len(active_dirs) == 3
        and not superseded_dirs & active_dirs
    )


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    checkpoint_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
