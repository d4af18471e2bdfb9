"""Detection of skewed keys that have too many rows for a single task."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark config key and default for the row count at or below which a key is never split.
ROW_THRESHOLD_CONF_KEY = "spark.orderlens.skew.fewRows"
_DEFAULT_ROW_THRESHOLD = "10000"

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 131_072


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a key column and the number of splits each one needs.

    Counting rows per bucket avoids shuffling the keys and bounds the result size. Other keys that
    hash to a skewed bucket are also treated as hot, which only adds a little overhead.
    """

    bucket: str
    parts_by_bucket: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "HotKeys | None":
        """Detect keys larger than a quarter of an average shuffle partition, or return None."""
        conf = df.sparkSession.conf
        n_quarter_partitions = 4 * int(conf.get("spark.sql.shuffle.partitions"))
        n_buckets = min(n_quarter_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
        bucket_sql = f"pmod(xxhash64({key}), {n_buckets})"
        bucket_sizes = dict(
            df.select(key).groupBy(F.expr(bucket_sql)).count().collect()
        )
        target_size = sum(bucket_sizes.values()) / n_buckets * _BUCKETS_PER_PARTITION
        threshold = max(
            target_size, int(conf.get(ROW_THRESHOLD_CONF_KEY, _DEFAULT_ROW_THRESHOLD))
        )
        splits = {
            bucket: math.ceil(n / threshold)
            for bucket, n in bucket_sizes.items()
            if n > threshold
        }
        return cls(bucket_sql, splits) if splits else None

    def parts(self) -> Column:
        """Return the number of splits for each row's key, which is 1 unless the key is hot."""
        hot_buckets = ", ".join(f"{bucket}L" for bucket in self.parts_by_bucket)
        map_entries = ", ".join(
            f"{bucket}L, {n}" for bucket, n in self.parts_by_bucket.items()
        )
        return F.expr(
            f"if({self.bucket} IN ({hot_buckets}), map({map_entries})[{self.bucket}], 1)"
        )
