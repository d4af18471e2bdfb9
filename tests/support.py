"""Test helpers for building small input datasets and comparing results."""

import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import (
    EXPORT_SCHEMAS,
    PERSON_KEY,
    WAREHOUSE_SCHEMAS,
    Columns,
    create_summary_df,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(
    spark: SparkSession, schema: Columns, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from partial records, filling omitted columns with null."""
    return create_summary_df(
        spark, ([record.get(name) for name in schema] for record in records), schema
    )


def create_export_df(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    return create_df(spark, EXPORT_SCHEMAS[name], records)


def create_order_fact_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Create an order fact DataFrame, generating an ``order_id`` for records that omit it."""
    records_with_ids = (
        {"order_id": f"o{i:04d}", **record} for i, record in enumerate(records)
    )
    return create_df(
        spark,
        {**WAREHOUSE_SCHEMAS["fact_orders"], PERSON_KEY: "string"},
        records_with_ids,
    )


def tokenize(text: str) -> list[str]:
    return re.findall(r"\w{2,}", text.lower())


def write_export(path: Path, name: str, records: Sequence[Mapping]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in EXPORT_SCHEMAS[name].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_exports(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each export as two Parquet files. Exports missing from ``tables`` are written empty."""
    for name in EXPORT_SCHEMAS:
        for part in range(2):
            records = tables.get(name, [])[part::2]
            write_export(
                output_dir / f"{name}.parquet" / f"{part}.parquet", name, records
            )
    return str(output_dir)


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet exports in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in EXPORT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(statement))


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans this thread executes within the block, including checkpoints."""
    job_description, plans = uuid.uuid4().hex, []
    status_store = spark._jsparkSession.sharedState().statusStore()
    start_offset = status_store.executionsCount()
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = status_store.executionsList(start_offset, 10_000).iterator()
    while executions.hasNext():
        execution = executions.next()
        if execution.description() == job_description:
            plans.append(execution.physicalPlanDescription())


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return sorted row tuples, comparing floats last to keep the order stable under rounding."""
    if isinstance(table, DataFrame):
        table = table.toArrow()

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if _is_non_nan_float(value)]
        return [
            "" if _is_non_nan_float(value) else repr(value) for value in row
        ], floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def _is_non_nan_float(value: object) -> bool:
    return isinstance(value, float) and not math.isnan(value)


def _is_close(found: object, wanted: object) -> bool:
    if _is_non_nan_float(found) and _is_non_nan_float(wanted):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return repr(found) == repr(wanted)
