"""Streaming jobs for orders, order updates and payments."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.numbers import total_amount
from orderlens.functions.times import elapsed_days
from orderlens.operators import rfm, star_schema
from orderlens.schemas import (
    MILESTONES,
    ORDER_TIMESTAMP_COLUMNS,
    PARSED_ORDER_SCHEMA,
    PERSON_KEY,
    PURCHASED,
)
from orderlens.sources.bucketed import get_or_create_bucketed_table
from orderlens.sources.files import join
from orderlens.sources.versions import VersionedFolder
from orderlens.streaming.job import (
    StreamingJob,
    add_counts_idempotently,
    deduplicate_stream,
)

# Each state row adds milliseconds of Python overhead, so many orders are bucketed into one row.
_ORDERS_PER_BUCKET = 1024
_MIN_BUCKETS = 512
# An order's funnel state is its month plus a 0/1 flag per milestone, e.g. "2022-01-011110".
_MONTH_WIDTH = len("yyyy-MM-dd")
_FUNNEL_STATE_WIDTH = _MONTH_WIDTH + len(MILESTONES)


class OrderState(StreamingJob):
    """Tracks each order's latest state from a stream with late and duplicate updates."""

    key = "order_id"
    columns = {
        **PARSED_ORDER_SCHEMA,
        "last_update_id": "bigint",
        "last_changed_at": "timestamp_ntz",
        "n_changes": "bigint",
    }

    def changes(self, updates: DataFrame) -> DataFrame:
        valid_updates = updates.where("order_id IS NOT NULL")
        fields = (
            "update_id",
            "export_date",
            "changed_at",
            "customer_id",
            "order_status",
        )
        versions = valid_updates.select(
            "order_id", F.struct(*fields, *ORDER_TIMESTAMP_COLUMNS).alias("change")
        )
        # Store each seen ID in its own state row; a per-order set would keep growing for hot keys.
        dedup_keys = ["order_id", "update_id"]
        distinct_ids = deduplicate_stream(valid_updates.select(dedup_keys), dedup_keys)
        return star_schema.parse_order_times(
            versions.unionByName(distinct_ids, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(*aliased_exprs(change="max(change)", n_changes="count(update_id)"))
            .select("order_id", "change.*", "n_changes")
            .withColumnsRenamed(
                {"update_id": "last_update_id", "changed_at": "last_changed_at"}
            )
        )


class FunnelCounts(StreamingJob):
    """Maintains monthly funnel counts from a stream of order updates.

    Each update retracts the order's previous contribution and adds its new one. Contributions are
    kept in Spark's state store in small hash buckets of orders, so a batch accesses only the
    buckets that contain its orders.
    """

    key = "order_month"
    columns = {"order_month": "date", **dict.fromkeys(MILESTONES, "bigint")}
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._first_orders = VersionedFolder(spark, join(location, "orders"))

    def initialise(self, raw_orders: DataFrame, expected_orders: int = 0) -> None:
        """Write the initial order snapshot that updates apply to, unless it already exists.

        Call this before the first start; the first batch loads the snapshot into state. Its row
        count fixes the number of buckets, so pass ``expected_orders`` if the stream will add many
        more orders.
        """
        if self._first_orders.latest() is None:
            n_orders = max(raw_orders.count(), expected_orders)
            n_buckets = max(n_orders // _ORDERS_PER_BUCKET, _MIN_BUCKETS)
            null_update_cols = aliased_exprs(
                update_id="bigint(NULL)", export_date="date(NULL)"
            )
            with self._first_orders.add(f"{n_buckets}-buckets") as version:
                self._versions(raw_orders.select("*", *null_update_cols)).write.parquet(
                    version.path
                )

    def changes(self, updates: DataFrame) -> DataFrame:
        versions = self._versions(updates)
        n_buckets = _MIN_BUCKETS
        if snapshot := self._first_orders.latest():
            if not snapshot.label.endswith("-buckets"):
                raise ValueError(
                    f"{self.location} has state without buckets. Take a new store."
                )
            n_buckets = int(snapshot.label.partition("-")[0])
            reader = updates.sparkSession.readStream.schema(versions.schema)
            versions = versions.union(reader.parquet(snapshot.path))
        return _compute_count_deltas(versions, n_buckets)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        month = f"try_cast(left(standing, {_MONTH_WIDTH}) AS date)"
        sums = {
            stage: f"sum(n_orders * int(substr(standing, {position}, 1)))"
            for position, stage in enumerate(MILESTONES, _MONTH_WIDTH + 1)
        }
        increments = batch_df.groupBy(*aliased_exprs(order_month=month)).agg(
            *aliased_exprs(**sums)
        )
        add_counts_idempotently(self.table, increments, batch_id)

    def current(self) -> DataFrame:
        return self.table.read().where("purchased > 0")

    @staticmethod
    def _versions(updates: DataFrame) -> DataFrame:
        """Encode each order version as a string: a sort key followed by the funnel state.

        All parts are fixed-width, so the latest version is the lexicographic maximum.
        """
        stage_flags = {
            stage: f"nvl2({timestamp_col}, '1', '0')"
            for stage, timestamp_col in MILESTONES.items()
        }
        # An order counts as purchased even without a purchase timestamp.
        stage_flags["purchased"] = "'1'"
        parts = (
            "nvl2(update_id, '1', '0')",
            _sortable_hex("update_id", bits=64),
            _sortable_hex("unix_date(export_date)", bits=32),
            f"nvl(string(trunc({PURCHASED}, 'month')), space({_MONTH_WIDTH}))",
            *stage_flags.values(),
        )
        parsed_updates = star_schema.parse_order_times(
            updates.where("order_id IS NOT NULL")
        )
        return parsed_updates.select(
            "order_id", F.concat(*map(F.expr, parts)).alias("version")
        )


def _sortable_hex(int_expr: str, bits: int) -> str:
    """Return SQL that encodes a signed integer as order-preserving hex, treating null as 0."""
    sign_flipped = f"nvl(bigint({int_expr}), 0) ^ shiftleft(1L, {bits - 1})"
    return f"right(lpad(hex({sign_flipped}), 16, '0'), {bits // 4})"


def _compute_count_deltas(versions: DataFrame, n_buckets: int) -> DataFrame:
    """Track each order's latest version and emit the resulting funnel count deltas.

    Each bucket has one state row holding a serialized Arrow table. A bucket that receives versions
    emits ``n_orders`` by funnel state (``standing``): negative counts for its contents before the
    batch and positive counts for its contents after it.
    """
    schema = pa.schema({"order_id": pa.string(), "version": pa.string()})

    def get_latest_versions(table: pa.Table) -> pa.Table:
        latest = table.group_by("order_id", use_threads=False).aggregate(
            [("version", "max")]
        )
        return latest.rename_columns({"version_max": "version"})

    def serialize_state(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, schema, options=options) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    def deserialize_state(data: bytes) -> pa.Table:
        return pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()

    def count_by_funnel_state(table: pa.Table, sign: int) -> pd.DataFrame:
        funnel_states = pc.utf8_slice_codeunits(table["version"], -_FUNNEL_STATE_WIDTH)
        distinct_states, n_orders = funnel_states.value_counts().flatten()
        return pd.DataFrame(
            {
                "standing": distinct_states.tolist(),
                "n_orders": sign * n_orders.to_numpy(),
            }
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from get_latest_versions(pa.table(batch)).to_batches()

    def update_bucket_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = (
            deserialize_state(state.get[0]) if state.exists else schema.empty_table()
        )
        for batch in batches:
            incoming = pa.table(
                {name: batch[name] for name in schema.names}, schema=schema
            )
            after = get_latest_versions(pa.concat_tables([after, incoming]))
        if not after.equals(before):
            state.update((serialize_state(after),))
        # Emit for unchanged buckets too: Spark buffers their state in memory until rows are output.
        yield count_by_funnel_state(before, -1)
        yield count_by_funnel_state(after, 1)

    # Deduplicate before the shuffle to limit skew from frequently updated orders.
    deduplicated = versions.mapInArrow(deduplicate_batches, versions.schema)
    bucketed = deduplicated.select(
        "*", *aliased_exprs(bucket=f"pmod(xxhash64(order_id), {n_buckets})")
    )
    return bucketed.groupBy("bucket").applyInPandasWithState(
        update_bucket_state,
        "standing string, n_orders long",
        "orders binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


class OrderPayments(StreamingJob):
    """Tracks each order's payment total, whether the order or its payments arrive first.

    The streams are unioned and aggregated rather than joined, so the state is one row per order.
    """

    key = "order_id"
    columns = {
        "order_id": "string",
        "state": "string",
        "customer_id": "string",
        "n_payments": "bigint",
        "payment_value": "double",
    }

    def changes(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        order_events = orders.selectExpr("order_id", "customer_id", "true AS is_order")
        payment_events = payments.selectExpr(
            "order_id", "payment_value", "false AS is_order"
        )
        return (
            order_events.unionByName(payment_events, allowMissingColumns=True)
            .where("order_id IS NOT NULL")
            .groupBy("order_id")
            .agg(
                *aliased_exprs(
                    known="any(is_order)",
                    customer_id="max(customer_id)",
                    n_payments="count_if(NOT is_order)",
                ),
                total_amount("payment_value").alias("total"),
            )
            .selectExpr(
                "order_id",
                "CASE WHEN NOT known THEN 'awaiting_order' WHEN n_payments > 0 THEN 'paid'"
                " ELSE 'unpaid' END AS state",
                "customer_id",
                "n_payments",
                "if(n_payments > 0, total, NULL) AS payment_value",
            )
        )


class PersonRfm(StreamingJob):
    """Maintains each person's recency, frequency and monetary value from a stream of orders.

    A new order changes everyone's recency, so the last purchase time is stored and recency is
    computed on read. Orders with no matching person are kept under a null key because they still
    advance the reference time for recency.

    Customers and payments are static inputs. The first run reduces them to two narrow, bucketed
    tables so they are not shuffled in each batch. Running totals are kept in Spark's state store.
    """

    key = PERSON_KEY
    columns = {
        PERSON_KEY: "string",
        "last_purchase_at": "timestamp_ntz",
        "frequency": "bigint",
        "monetary": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        customers: DataFrame,
        payments: DataFrame,
    ):
        super().__init__(spark, location)
        persons = star_schema.get_customer_attribute(customers, PERSON_KEY)
        totals = star_schema.payment_totals(payments).drop("n_payments")
        self._persons = get_or_create_bucketed_table(
            persons, "customer_id", join(location, "persons")
        )
        self._payments = get_or_create_bucketed_table(
            totals, "order_id", join(location, "payments")
        )

    def changes(self, orders: DataFrame) -> DataFrame:
        dated_orders = star_schema.dated_orders(star_schema.parse_order_times(orders))
        with_payments = dated_orders.join(self._payments, "order_id", "left")
        return rfm.aggregate_purchases(
            with_payments.join(self._persons, "customer_id", "left"), PERSON_KEY
        )

    def current(self) -> DataFrame:
        persons = self.table.read()
        recency = elapsed_days(
            "last_purchase_at", persons.agg(F.max("last_purchase_at")).scalar()
        )
        return persons.where(f"{PERSON_KEY} IS NOT NULL").select(
            PERSON_KEY,
            "last_purchase_at",
            recency.alias("recency_days"),
            "frequency",
            "monetary",
        )
