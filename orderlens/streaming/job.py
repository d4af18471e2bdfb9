"""Base class and helpers for checkpointed streaming jobs that write micro-batches to a table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.schemas import Columns
from orderlens.session import temporary_settings
from orderlens.sources.files import join
from orderlens.sources.keyed_table import KeyedTable

# Use RocksDB because per-order state outgrows the default state store on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Incrementally updates a table under ``location``, resuming from the checkpoint stored there.

    Exports can arrive months late, so jobs use no watermark and never drop late data. Each batch
    writes only the keys it changed. Batches may be replayed after a failure, so writes are
    idempotent: jobs that aggregate in Spark's state store rewrite the same values, and jobs that
    increment stored counts detect the replay by its batch tag.
    """

    key: str
    columns: Columns
    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self.table = KeyedTable(spark, join(location, "table"), self.key, self.columns)

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the stream whose batches are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)

    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes all
        available data and stops.

        State is stored in RocksDB unless the session configures another provider. The number of
        state ``partitions`` defaults to the session's shuffle partitions and is fixed on the first
        run.
        """
        spark = streams[0].sparkSession
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONF.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join(self.location, "checkpoint"))
            .trigger(processingTime=every, availableNow=None if every else True)
            .foreachBatch(self.store)
        )
        # The query copies the session settings when it starts.
        with temporary_settings(spark, settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, partitions=partitions).awaitTermination()


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream across batches, keeping the first row for each key.

    ``dropDuplicates`` shuffles all duplicates of a row to the same task. Removing exact duplicates
    within each Arrow batch first limits the skew caused by heavily duplicated rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def add_counts_idempotently(
    table: KeyedTable, increments: DataFrame, batch_id: int
) -> None:
    """Add a batch's increments to a table of daily or monthly counts, unless already applied.

    The batch ID is committed with the totals to prevent double counting on replay.
    """
    tag = f"batch{batch_id}"
    if table.last_tag() == tag:
        # Spark commits a batch's state only if the batch is fully consumed.
        increments.write.format("noop").mode("append").save()
        return
    count_cols = [name for name in table.columns if name != table.key]
    totals = increments.unionByName(table.read()).groupBy(table.key).sum(*count_cols)
    table.replace(totals.toDF(table.key, *count_cols), tag)
