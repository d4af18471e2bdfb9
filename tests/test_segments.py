"""Tests for customer segmentation against an in-memory reference k-means implementation."""

from collections import Counter

import numpy as np
import pytest

from orderlens.operators import segments
from orderlens.operators.rfm import FEATURES
from orderlens.queries import segments as queries
from orderlens.queries import segments_sql
from orderlens.queries.complaints_sql import build_themes_sql
from orderlens.queries.sentiment_sql import (
    NEGATIVE_REVIEWS_SQL,
    REVIEWS_WITH_SENTIMENT_SQL,
    WHOLE_TEXT_SENTIMENT_SQL,
)
from orderlens.queries.warehouse_sql import parse_timestamp_sql
from orderlens.schemas import PERSON_KEY, PURCHASED, create_summary_df
from tests.support import run_duckdb_sql, get_sample_data_dir, to_sorted_rows

BUYER_SCHEMA = {
    "buyer": "int",
    "recency_days": "bigint",
    "frequency": "bigint",
    "monetary": "double",
}


def buyers(spark, points):
    return create_summary_df(
        spark, [(i, *point) for i, point in enumerate(points)], BUYER_SCHEMA
    )


def get_feature_matrix(pdf):
    return pdf[list(FEATURES)].to_numpy(float)


def standardize(features, reference):
    has_variance = reference.min(axis=0) < reference.max(axis=0)
    return (features - reference.mean(axis=0)) / np.where(
        has_variance, reference.std(axis=0), np.inf
    )


def distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def run_reference_kmeans(points, centroids, max_iterations):
    labels = None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = distances(points, centroids).round(11).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(len(members) * members.var(axis=0).sum() for members in clusters)


def compute_best_reference_inertia(points, k):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_distances = distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        inertias.append(
            compute_inertia(points, run_reference_kmeans(points, centroids, 300))
        )
    return min(inertias)


def assert_segments_near_optimal(segmented_pdf):
    features = get_feature_matrix(segmented_pdf)
    labels = segmented_pdf.segment.to_numpy()
    points = standardize(features, features)
    assert set(labels) == {0, 1, 2, 3}
    assert (np.diff(compute_centroids(features, labels)[:, 0]) >= 0).all()
    assert (
        distances(points, compute_centroids(points, labels)).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert compute_inertia(points, labels) <= 1.05 * compute_best_reference_inertia(
        points, 4
    )


@pytest.fixture(scope="module")
def customers(spark):
    return queries.customer_rfm_segments(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()


def test_customer_segments_are_near_optimal(customers):
    assert_segments_near_optimal(customers)
    features = run_duckdb_sql(
        get_sample_data_dir("sf0.01"), segments_sql.RFM_FEATURES_SQL
    )
    assert sorted(customers.customer_id) == sorted(features["customer_id"].to_pylist())


def test_person_segments_handle_dominant_buyer(spark, awkward_dir):
    assert_segments_near_optimal(
        queries.person_rfm_segments(spark, awkward_dir).toPandas()
    )


def test_outlier_in_every_feature_does_not_collapse_other_clusters(spark):
    inliers = [
        (days + i % 3, 1, 50.0 + i % 7) for days in (10, 60, 110) for i in range(40)
    ]
    segmented_df = segments.segment(buyers(spark, [*inliers, (700_000, 9000, 1e9)]))
    expected = [0] * 40 + [1] * 40 + [2] * 40 + [3]
    assert [row.segment for row in sorted(segmented_df.collect())] == expected


@pytest.mark.parametrize(
    "points, expected",
    [
        ([], []),
        ([(5, 1, 0.1)] * 3, [0, 0, 0]),
        ([(5, 2, 20.0), (5, 3, 10.0), (5, 1, 20.0), (5, 1, 20.0)], [2, 0, 1, 1]),
    ],
)
def test_fewer_than_k_distinct_points_get_one_segment_each(spark, points, expected):
    segmented_df = segments.segment(buyers(spark, points))
    assert [row.segment for row in sorted(segmented_df.collect())] == expected


def test_segments_do_not_depend_on_partitioning(spark, customers):
    repartitioned_df = queries.rfm_features(
        spark, get_sample_data_dir("sf0.01")
    ).repartition(7)
    actual = dict(
        segments.segment(repartitioned_df).select("customer_id", "segment").collect()
    )
    assert actual == dict(zip(customers.customer_id, customers.segment))


def test_profiles_crosstab_and_report_describe_the_same_segments(spark, customers):
    data_dir = get_sample_data_dir("sf0.01")
    groups = customers.groupby("segment")
    profiles_pdf = groups[list(FEATURES)].mean().round(1).assign(size=groups.size())
    assert to_sorted_rows(queries.segment_profiles(spark, data_dir)) == list(
        profiles_pdf.itertuples(name=None)
    )
    assert to_sorted_rows(queries.segment_sizes(spark, data_dir)) == list(
        groups.size().items()
    )

    reviews_pdf = (
        run_duckdb_sql(data_dir, REVIEWS_WITH_SENTIMENT_SQL)
        .to_pandas()
        .merge(customers)
    )
    counts_pdf = (
        reviews_pdf.groupby(["segment", "model_sentiment"]).size().unstack(fill_value=0)
    )
    shares_pdf = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).round(3)
    expected = [
        (segment, counts_pdf.loc[segment].sum(), *shares_pdf.loc[segment])
        for segment in counts_pdf.index
    ]
    assert (
        to_sorted_rows(queries.segment_sentiment_crosstab(spark, data_dir)) == expected
    )

    report = to_sorted_rows(queries.segmentation_report(spark, data_dir))
    assignments = sorted(zip(customers.customer_id, customers.segment))
    assert [(row[0], row[4]) for row in report] == assignments
    metrics_pdf = profiles_pdf[["size", *FEATURES]].join(shares_pdf)
    assert {row[4:] for row in report} == set(metrics_pdf.itertuples(name=None))


def test_crosstab_supports_custom_join_key_and_fills_missing_labels(spark):
    reviews = [
        ("p", "negative"),
        ("p", "positive"),
        ("q", "positive"),
        ("unknown", "neutral"),
    ]
    scored_df = create_summary_df(
        spark, reviews, {PERSON_KEY: "string", "model_sentiment": "string"}
    )
    persons = [("p", 0), ("q", 0), ("silent", 1)]
    segmented_df = create_summary_df(
        spark, persons, {PERSON_KEY: "string", "segment": "int"}
    )
    crosstab_df = segments.sentiment_crosstab(scored_df, segmented_df, PERSON_KEY)
    assert to_sorted_rows(crosstab_df) == [(0, 3, 0.333, 0.0, 0.667)]


def test_reviews_and_complaints_are_joined_to_customer_segment(spark, customers):
    data_dir = get_sample_data_dir("sf0.01")
    segment_by_customer = dict(zip(customers.customer_id, customers.segment))
    reviews = to_sorted_rows(run_duckdb_sql(data_dir, WHOLE_TEXT_SENTIMENT_SQL))
    expected = [(*review, segment_by_customer.get(review[1])) for review in reviews]
    assert to_sorted_rows(queries.reviews_with_segment(spark, data_dir)) == expected

    themes_sql = build_themes_sql(NEGATIVE_REVIEWS_SQL)
    joined_sql = (
        f"SELECT customer_id, theme FROM raw_orders NATURAL JOIN ({themes_sql})"
    )
    counts = Counter(
        (segment_by_customer.get(customer_id), theme)
        for customer_id, theme in to_sorted_rows(run_duckdb_sql(data_dir, joined_sql))
    )
    actual = queries.complaints_by_segment(spark, data_dir).collect()
    assert {(row.segment, row.theme): row.n_complaints for row in actual} == counts


def test_refine_segments_matches_lloyds_algorithm_from_reference_centroids(spark):
    data_dir = get_sample_data_dir("sf0.01")
    features = get_feature_matrix(
        run_duckdb_sql(data_dir, segments_sql.RFM_FEATURES_BY_PERSON_SQL).to_pandas()
    )
    labels = run_reference_kmeans(
        standardize(features, features),
        standardize(segments.REFERENCE_CENTROIDS, features),
        20,
    )
    expected = np.column_stack(
        [*np.unique(labels, return_counts=True), compute_centroids(features, labels)]
    )
    assert np.array(
        to_sorted_rows(queries.refine_segments(spark, data_dir))
    ) == pytest.approx(expected)


def test_refit_breaks_ties_by_lowest_id_and_preserves_empty_cluster_ids(spark):
    centroids = [(60, 1, 150), (9000, 1, 150), (400, 1, 150)]
    points = [(days, 1, 150.0) for days in (7, 230, 231, 613)]
    refined_df = segments.refit_segments(
        buyers(spark, points), centroids, max_iterations=1
    )
    assert [row.segment for row in sorted(refined_df.collect())] == [0, 0, 2, 2]


def test_sweep_reports_accurate_non_increasing_costs(spark):
    data_dir = get_sample_data_dir("sf0.001")
    points = (
        run_duckdb_sql(data_dir, segments_sql.STANDARDIZE_FEATURES_SQL)
        .to_pandas()
        .iloc[:, 1:]
        .to_numpy()
    )
    fits = sorted(queries.segment_count_sweep(spark, data_dir).collect())
    assert [fit.k for fit in fits] == list(range(2, 9))
    assert (np.diff([fit.cost for fit in fits]) <= 0).all()
    for fit in fits:
        assert fit.n_customers == sum(fit.sizes) == len(points)
        assert fit.sizes == sorted(fit.sizes, reverse=True) and len(fit.sizes) == fit.k
        assert fit.total_cost == pytest.approx((points**2).sum())
        assert fit.explained == pytest.approx(1 - fit.cost / fit.total_cost)
        assert distances(points, fit.centres).min(axis=1).sum() == pytest.approx(
            fit.cost, rel=0.01
        )
        assert fit.cost <= 1.05 * compute_best_reference_inertia(points, fit.k)


def test_sweep_caps_k_at_number_of_distinct_points(spark):
    fits_df = segments.sweep_segment_counts(
        buyers(spark, [(1, 1, 5.0), (1, 1, 5.0), (2, 1, 5.0), (90, 1, 5.0)])
    )
    assert to_sorted_rows(fits_df.select("k", "sizes")) == [(2, [3, 1]), (3, [2, 1, 1])]


def test_migration_applies_saved_scaling_and_centroids(spark):
    data_dir = get_sample_data_dir("sf0.01")
    baseline_sql = f"""
        WITH early AS (SELECT * FROM raw_orders WHERE {parse_timestamp_sql(PURCHASED)} < DATE '2022-07-01')
        SELECT * FROM (
            WITH raw_orders AS (SELECT * FROM early)
            SELECT * FROM ({segments_sql.RFM_FEATURES_BY_PERSON_SQL})
        )
    """
    migration_pdf = (
        queries.segment_migration(spark, data_dir).toPandas().set_index(PERSON_KEY)
    )
    baseline_pdf = (
        run_duckdb_sql(data_dir, baseline_sql).to_pandas().set_index(PERSON_KEY)
    )
    assert (
        len(migration_pdf)
        == run_duckdb_sql(data_dir, segments_sql.RFM_FEATURES_BY_PERSON_SQL).num_rows
    )
    assert set(migration_pdf.old_segment.dropna().index) == set(baseline_pdf.index)
    baseline_pdf["segment"] = migration_pdf.old_segment.dropna().astype(int)
    assert_segments_near_optimal(baseline_pdf)

    baseline_features = get_feature_matrix(baseline_pdf)
    centroids = compute_centroids(
        standardize(baseline_features, baseline_features),
        baseline_pdf.segment.to_numpy(),
    )
    expected_labels = distances(
        standardize(get_feature_matrix(migration_pdf), baseline_features), centroids
    ).argmin(axis=1)
    assert (expected_labels == migration_pdf.new_segment).mean() >= 0.98
