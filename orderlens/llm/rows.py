"""DataFrame helpers for handling null or non-unique ids, duplicate rows and extra columns."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.arrays import text_slices

# Vectorised code uses tens of bytes of memory per byte of text, so batches are sliced to this size.
SLICE_BYTES = 1 << 21


class _CodeShippingWrapper:
    """Unpickles to the wrapped value, using cloudpickle to ship its classes like a task closure."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size so that each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(model))


def make_batched_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF, slicing batches by the first array's text size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(arrays[0], slice_bytes):
                yield func(*(array[row_slice] for array in arrays))

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)


def with_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns with the same names.

    Uses a generator expression so that Spark evaluates the struct once regardless of later use.
    """
    return df.select(
        *columns_except(df, *names), F.inline(F.array(struct_col)).alias(*names)
    )


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    excluded = {name.lower() for name in names}
    selected = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in selected]


def row_key(df: DataFrame, id_column: str, text_column: str) -> Column:
    """Return a non-null struct of ``id`` and ``tag`` (a row hash) that only duplicate rows share.

    Use it to join results back to their rows even when ids are null or non-unique. It is wrapped in
    a generator because the planning cost of an expression over all columns doubles per column.
    """
    metadata_json = F.to_json(F.struct(*columns_except(df, text_column)))
    id_type = df.select(id_column).schema[0].dataType
    # Match the type of a key read back from storage so that joins avoid a cast and extra shuffle.
    stored_type = StructType().add("id", id_type).add("tag", "long")
    key = F.struct(id_column, F.xxhash64(text_column, metadata_json)).cast(stored_type)
    return F.explode(F.array(key))


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return one ``row`` struct per ``key``, with partial deduplication before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed = df.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def utf8_bytes(text_column: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
