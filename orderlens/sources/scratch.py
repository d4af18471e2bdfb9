"""Intermediate data, kept in the cluster's shared checkpoint folder to survive lost executors."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import temporary_settings
from orderlens.sources.files import HadoopFileSystem, join

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so it can be reused without recomputation."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that lasts until the application ends.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner size
    statistics. Spark releases the upstream shuffle files immediately, as they are no longer needed.
    """
    spark = df.sparkSession
    path = join(create_scratch_folder(spark, "table"), "rows")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that lasts until the application ends."""
    folder = join(checkpoint_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    HadoopFileSystem(spark, folder).make_temporary_folder(folder)
    return folder
