"""Bucketed lookup tables, shuffled once at write time instead of in every join."""

import hashlib

from pyspark.sql import DataFrame

from orderlens.functions.expressions import quoted
from orderlens.schemas import to_ddl
from orderlens.sources.files import HadoopFileSystem
from orderlens.sources.versions import Version, VersionedFolder


def get_or_create_bucketed_table(df: DataFrame, key: str, location: str) -> DataFrame:
    """Return the table at ``location``, bucketed by ``key``, creating it from ``df`` if missing.

    The bucket count is fixed to the value of ``spark.sql.shuffle.partitions`` at write time.
    """
    spark = df.sparkSession
    folder = VersionedFolder(
        spark, HadoopFileSystem(spark, location).absolute(str(location))
    )
    if folder.latest() is None:
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with folder.add(f"{n_buckets}-buckets") as new_version:
            writer = (
                df.repartition(n_buckets, key)
                .write.bucketBy(n_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(
                _table_name(new_version), "parquet", path=new_version.path
            )
    version = folder.latest()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_table_name(version)} ({to_ddl(dict(df.dtypes))})"
        f" USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`)"
        f" INTO {version.label.partition('-')[0]} BUCKETS LOCATION {quoted(version.path)}"
    )
    return spark.table(_table_name(version))


def _table_name(version: Version) -> str:
    return f"orderlens_lookup_{hashlib.sha256(version.path.encode()).hexdigest()[:16]}"
