"""Streaming jobs give the batch result, whatever the order of arrival and despite a crash."""

import random
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.labels import SENTIMENTS
from orderlens.functions.times import parse_date
from orderlens.operators import funnel, sentiment, star_schema
from orderlens.queries.segments import rfm_features_by_person
from orderlens.schemas import APPROVED, DELIVERED, EXPORT_SCHEMAS, MILESTONES, PURCHASED
from orderlens.sources.exports import read_export, stream_export
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.versions import VersionedFolder
from orderlens.streaming.orders import (
    FunnelCounts,
    OrderPayments,
    OrderState,
    PersonRfm,
)
from orderlens.streaming.reviews import DailySentiment, LatestReview
from tests.awkward_data import generate_edge_case_exports
from tests.support import (
    assert_tables_equal,
    create_export_df,
    to_sorted_rows,
    write_export,
)


@pytest.fixture
def whole(spark, awkward_dir):
    return partial(read_export, spark, awkward_dir)


@pytest.fixture
def replay(spark, tmp_path):
    """Stream shuffled exports in two batches, crashing right after the first one's first write."""

    def crash_after(write):
        def crashing(*arguments, **options):
            write(*arguments, **options)
            raise OSError("lost the machine")

        return patch.object(KeyedTable, write.__name__, crashing)

    def run(make_job, *names):
        for name in names:
            records = generate_edge_case_exports()[name]
            random.Random(1).shuffle(records)
            for part in range(2):
                write_export(
                    tmp_path / name / f"{part}.parquet", name, records[part::2]
                )
        streams = [
            stream_export(spark, tmp_path / name, name, files_per_batch=1)
            for name in names
        ]

        job = make_job(spark, tmp_path / "job")
        with crash_after(KeyedTable.merge), crash_after(KeyedTable.replace):
            with pytest.raises(StreamingQueryException, match="lost the machine"):
                job.catch_up(*streams)
        restarted = make_job(spark, tmp_path / "job")
        restarted.catch_up(*streams)
        assert {
            path.name for path in tmp_path.glob("job/checkpoint/commits/[0-9]")
        } == {"0", "1"}
        assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/1").read_text()
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
        return restarted.current()

    return run


def get_latest_changes(updates):
    age = "row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC, export_date DESC)"
    n_changes = "bigint(size(collect_set(update_id) OVER (PARTITION BY order_id)))"
    ranked = updates.select("*", *aliased_exprs(age=age, n_changes=n_changes))
    return ranked.filter("order_id IS NOT NULL AND age = 1")


def test_order_state(replay, whole):
    last = star_schema.parse_order_times(get_latest_changes(whole("order_updates")))
    expected = last.select(
        *EXPORT_SCHEMAS["raw_orders"], "update_id", "changed_at", "n_changes"
    )
    assert_tables_equal(
        replay(OrderState, "order_updates"), expected.toDF(*OrderState.columns)
    )


def test_funnel_counts(replay, whole):
    def make_job(spark, location):
        job = FunnelCounts(spark, location)
        job.initialise(whole("raw_orders"))
        return job

    changed = get_latest_changes(whole("order_updates")).select(
        *EXPORT_SCHEMAS["raw_orders"]
    )
    orders = whole("raw_orders").join(changed, "order_id", "left_anti").union(changed)
    parsed = star_schema.parse_order_times(orders).selectExpr(
        "*", "NULL AS review_score"
    )
    expected = funnel.monthly_funnel(parsed).select("order_month", *MILESTONES)
    assert_tables_equal(replay(make_job, "order_updates"), expected)


def test_order_payments(replay, whole):
    orders = whole("raw_orders").selectExpr("order_id", "customer_id", "true AS known")
    expected = orders.join(
        star_schema.payment_totals(whole("raw_payments")), "order_id", "full"
    )
    expected = expected.selectExpr(
        "order_id",
        "nvl2(known, nvl2(n_payments, 'paid', 'unpaid'), 'awaiting_order') AS state",
        "customer_id",
        "nvl(n_payments, 0) AS n_payments",
        "payment_value",
    )
    assert_tables_equal(replay(OrderPayments, "raw_orders", "raw_payments"), expected)


def test_person_rfm(spark, awkward_dir, replay, whole):
    make_job = partial(
        PersonRfm, customers=whole("raw_customers"), payments=whole("raw_payments")
    )
    persons = replay(make_job, "raw_orders").drop("last_purchase_at")
    assert_tables_equal(persons, rfm_features_by_person(spark, awkward_dir))


def test_a_small_batch_touches_only_its_own_orders(spark, tmp_path):
    job = FunnelCounts(spark, tmp_path / "job")
    orders = [{"order_id": f"o{i}", PURCHASED: "2022-01-05"} for i in range(300)]
    job.initialise(create_export_df(spark, "raw_orders", orders))
    moved = {"order_id": "o1", "export_date": date(2023, 1, 1), PURCHASED: "2022-02-05"}
    for number in range(2):
        change = moved | {"update_id": number, "order_id": f"o{number}"}
        write_export(
            tmp_path / "landing" / f"{number}.parquet", "order_updates", [change]
        )
        query = job.start(stream_export(spark, tmp_path / "landing", "order_updates"))
        query.awaitTermination()
    progress = query.lastProgress
    assert progress.numInputRows == progress.stateOperators[0].numRowsUpdated == 1
    assert [row[:2] for row in to_sorted_rows(job.current())] == [
        (date(2022, 1, 1), 298),
        (date(2022, 2, 1), 2),
    ]


def run_funnel_micro_batch(spark, tmp_path, number, changes):
    """Resume the funnel job on one more file; return its counts and the state rows written."""
    records = [{"export_date": date(2023, 1, 1), **change} for change in changes]
    write_export(tmp_path / "landing" / f"{number}.parquet", "order_updates", records)
    job = FunnelCounts(spark, tmp_path / "job")
    query = job.start(stream_export(spark, tmp_path / "landing", "order_updates"))
    query.awaitTermination()
    return (
        to_sorted_rows(job.current()),
        query.lastProgress.stateOperators[0].numRowsUpdated,
    )


def test_many_orders_share_a_state_row(spark, tmp_path):
    orders = [{"order_id": f"o{i}", PURCHASED: "2022-01-05"} for i in range(6000)]
    FunnelCounts(spark, tmp_path / "job").initialise(
        create_export_df(spark, "raw_orders", orders)
    )
    change = {
        "order_id": "o1",
        "update_id": 2,
        PURCHASED: "2022-02-05",
        APPROVED: "2022-02-06",
    }
    counts, n_written = run_funnel_micro_batch(spark, tmp_path, 0, [change])
    assert counts == [(date(2022, 1, 1), 5999, 0, 0, 0), (date(2022, 2, 1), 1, 1, 0, 0)]
    assert n_written < len(orders) / 10
    late = {"order_id": "o1", "update_id": 1}
    assert run_funnel_micro_batch(spark, tmp_path, 1, [change, late]) == (counts, 0)


def test_buckets_follow_the_expected_orders_and_outlast_a_restart(spark, tmp_path):
    orders = [{"order_id": f"o{i}", PURCHASED: "2022-01-05"} for i in range(200)]
    first = create_export_df(spark, "raw_orders", orders)
    FunnelCounts(spark, tmp_path / "job").initialise(first, expected_orders=10**12)
    assert run_funnel_micro_batch(spark, tmp_path, 0, []) == (
        [(date(2022, 1, 1), 200, 0, 0, 0)],
        200,
    )
    FunnelCounts(spark, tmp_path / "job").initialise(first)
    counts, _ = run_funnel_micro_batch(
        spark, tmp_path, 1, [{"order_id": "o7", "update_id": 1}]
    )
    assert counts == [(None, 1, 0, 0, 0), (date(2022, 1, 1), 199, 0, 0, 0)]


def test_the_greatest_update_id_wins_and_then_the_latest_export(spark, tmp_path):
    days = [date(1900, 1, 1), date(1969, 12, 31), date(1970, 1, 1), date(9999, 12, 31)]
    ids = [-(2**63), -16, -1, 0, 9, 10, 16, 2**53, 2**53 + 1, 2**63 - 1]
    ages = [
        {"update_id": update_id, "export_date": day}
        for update_id in ids
        for day in days
    ]
    lost = {PURCHASED: "9999-12-31", DELIVERED: "9999-12-31"}
    won = {PURCHASED: "1969-12-31", APPROVED: "1970-01-01"}
    first, second = [], []
    for i, (older, newer) in enumerate(zip(ages, ages[1:])):
        in_order = {"order_id": f"a{i}"}
        late = {"order_id": f"é{i}"}
        first += [in_order | older | lost, late | newer | won]
        second += [in_order | newer | won, late | older | lost]
    unchanged = create_export_df(spark, "raw_orders", [{"order_id": "", **lost}])
    FunnelCounts(spark, tmp_path / "job").initialise(unchanged)
    run_funnel_micro_batch(spark, tmp_path, 0, first)
    counts, _ = run_funnel_micro_batch(
        spark, tmp_path, 1, [*second, {"order_id": "", **ages[0], **won}]
    )
    assert counts == [(date(1969, 12, 1), 79, 79, 0, 0)]


def test_a_store_without_buckets_is_refused(spark, tmp_path):
    VersionedFolder(spark, tmp_path / "job" / "orders").mark("full")
    with pytest.raises(ValueError, match="Take a new store"):
        run_funnel_micro_batch(spark, tmp_path, 0, [])


def test_no_batch_shuffles_customers_or_payments(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    whole = partial(read_export, session, awkward_dir)
    PersonRfm(session, tmp_path, whole("raw_customers"), whole("raw_payments"))
    # A new process starts with an empty catalog.
    for table in session.catalog.listTables(pattern="orderlens_lookup_*"):
        session.sql(f"DROP TABLE {table.name}")
    job = PersonRfm(session, tmp_path, whole("raw_customers"), whole("raw_payments"))
    plan = (
        job.changes(whole("raw_orders"))._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == 3


def test_latest_review(replay, whole, scorer):
    scored = sentiment.with_text_sentiment(
        star_schema.latest_review(whole("raw_reviews")), scorer
    )
    latest = replay(partial(LatestReview, scorer=scorer), "raw_reviews")
    assert_tables_equal(latest, scored.select(*LatestReview.columns))


def test_daily_sentiment(replay, whole, scorer):
    reviews = sentiment.with_rating_sentiment(whole("raw_reviews").distinct())
    expected = (
        sentiment.with_text_sentiment(reviews, scorer)
        .withColumn("day", parse_date("review_answer_timestamp"))
        .dropna(subset=["day", "model_sentiment"])
        .groupBy("day")
        .agg(
            F.count("*").alias("n_reviews"),
            *(
                F.count_if(F.col("model_sentiment") == label).alias(label)
                for label in SENTIMENTS
            ),
            *aliased_exprs(agreement="avg(int(rating_sentiment = model_sentiment))"),
        )
    )
    assert_tables_equal(
        replay(partial(DailySentiment, scorer=scorer), "raw_reviews"), expected
    )
