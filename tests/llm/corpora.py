"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_sample_data_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "count",
    "size",
    "salt",
    "start",
    "bytes",
    "blob",
    "id",
    "a.b",
)


def table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(DOCUMENT_SCHEMA, rows)).coalesce(2)


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(PAGE_SCHEMA, rows)).coalesce(2)


def vectors(
    spark: SparkSession, rows: Iterable[Sequence], element_type: pa.DataType
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(table(schema, rows)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add conflicting columns, plus enough filler to hang any plan exponential in column count."""
    names = (
        *CONFLICTING_COLUMN_NAMES,
        *extra_names,
        *(f"extra_{i}" for i in range(30)),
    )
    extra_cols = F.inline(
        F.array(F.struct(*(F.lit("extra").alias(name) for name in names)))
    )
    return df.select("*", extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags"))


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    return all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_rows(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        Path(get_sample_data_dir(scale), f"{name}.parquet")
    ).to_pylist()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
