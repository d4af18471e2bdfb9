"""Join helpers for salting skewed keys and pre-filtering large tables against small batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.skew import HotKeys

# Keys are broadcast as 8-byte hashes, so this limit gives a hash table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

KeyFilter = Callable[[DataFrame, str], DataFrame]


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df``, salting hot keys to mitigate skew.

    Unless either side is broadcastable, key frequencies are counted first. Rows with a hot key are
    then salted, and the matching lookup row is replicated for each salt value. If ``df`` is
    expensive to compute twice, pass a cheaper DataFrame with a similar key distribution as ``like``.

    Adaptive query execution (AQE) is not enough here. It does not split a join whose other side was
    just grouped by the join key, and it detects skew by compressed size, which underestimates
    partitions with many identical rows.
    """
    keys = (df if like is None else like).select(join_key)
    hot_keys = (
        None
        if _is_broadcastable(keys) or _is_broadcastable(lookup_df)
        else HotKeys.find(keys, join_key)
    )
    if not hot_keys:
        return df.join(lookup_df, join_key, how)
    # Salting by partition ID distributes even identical rows and is stable across task retries.
    salted = df.withColumn("salt", F.spark_partition_id() % hot_keys.parts())
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), hot_keys.parts() - 1))
    )
    return salted.join(replicated, [join_key, "salt"], how).drop("salt")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def build_key_filter(batch: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> KeyFilter:
    """Return a function that pre-filters a large table to the join keys present in ``batch``.

    The batch is counted eagerly. If it has at most ``max_rows`` rows, a broadcast semi join on key
    hashes drops nearly all unmatched rows before any shuffle. Otherwise, the filter is a no-op.
    This is only an optimisation: callers must still join the result with the batch.
    """
    if batch.count() > max_rows:
        return lambda df, join_key: df

    def filter_by_batch_keys(df: DataFrame, join_key: str) -> DataFrame:
        key_hashes = F.broadcast(
            batch.selectExpr(f"xxhash64({join_key}) AS wanted_hash")
        )
        return df.join(
            key_hashes, F.expr(f"xxhash64({join_key}) = wanted_hash"), "left_semi"
        )

    return filter_by_batch_keys
