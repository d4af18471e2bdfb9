import math

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import queries
from orderlens.llm.approximate_search import CosineIndex
from orderlens.llm.cross_polytope import HashTables, hadamard_transform
from tests.llm import corpora
from tests.support import get_sample_data_dir


def verify_and_compute_recall(results, vectors, query_ids, k):
    """Assert that scores and ranks are exact, and return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        query_rows = sorted(row for row in results if row.query_id == query_id)
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -2
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert [row.score for row in query_rows] == pytest.approx(
            [cosines[row.vec_id] for row in query_rows], abs=1e-12
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-cosines, kind="stable")[:k])
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_hadamard_transform_matches_hadamard_matrix():
    signs = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    assert np.allclose(hadamard_transform(np.eye(16)), signs / 4)


@pytest.mark.parametrize("bits", [3, 9, 12])
def test_probes_include_query_buckets_and_find_neighbour_at_threshold(bits):
    vectors, neighbours = np.random.default_rng(0).normal(size=(2, 40, 32))
    tables = HashTables(32, 3, bits, seed=1)
    thresholds = tables.thresholds_to_find(vectors, neighbours)
    cases = zip(
        zip(*tables.affinities(vectors)),
        tables.buckets(vectors),
        tables.buckets(neighbours),
        thresholds,
    )
    for affinities, query_buckets, neighbour_buckets, threshold in cases:
        assert set(tables.probes(affinities, math.inf)) == set(query_buckets)
        assert set(tables.probes(affinities, threshold - 1e-4)) & set(neighbour_buckets)
        if math.isfinite(threshold):
            assert not set(tables.probes(affinities, threshold + 1e-4)) & set(
                neighbour_buckets
            )


def test_probing_achieves_high_recall_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 64))
    query_vectors = vectors[:1100] + rng.normal(0, 0.5, (1100, 64))
    tables = HashTables(64, 8, 10, seed=0)
    thresholds = tables.thresholds_to_find(query_vectors[100:], vectors[100:1100])
    threshold = np.quantile(thresholds, 0.02, method="lower")
    buckets = tables.buckets(vectors)
    probes_per_query = (
        tables.probes(affinities, threshold)
        for affinities in zip(*tables.affinities(query_vectors[:100]))
    )
    candidates = np.array(
        [np.isin(buckets, probes).any(axis=1) for probes in probes_per_query]
    )
    assert candidates.diagonal().mean() >= 0.9 and candidates.mean() < 0.03


def test_search_handles_small_tiles_and_skewed_data(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.1, 10, (1500, 1))
    vectors[::3] = vectors[0]
    vectors_df = corpora.vectors(spark, enumerate(vectors.tolist()), pa.float64())
    index = CosineIndex(vectors_df, tile_rows=200)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = index.search(query_df, 5)
    recall = verify_and_compute_recall(
        result_df.collect(), vectors, range(0, 1500, 10), 5
    )
    assert recall >= 0.9 and index.recall(query_df, result_df, 5) == pytest.approx(
        recall
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [1e200]),
        (2, [2.0, 0.0]),
        (3, [-3.0, -4.0]),
        (4, [0.0, -0.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf]),
        (9, []),
        (None, [3.0, 4.0]),
    ]
    vectors_df = corpora.with_conflicting_columns(
        corpora.vectors(spark, rows, pa.float64()), "vector", "buckets"
    )
    results = sorted(
        CosineIndex(vectors_df)
        .search(vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 5)
        .collect()
    )
    assert [(row.query_id, row.rank) for row in results] == [(0, 1), (0, 2), (0, 3)]
    assert {row.vec_id: row.score for row in results} == pytest.approx(
        {1: 0.6, 2: 0.6, 3: -1}
    )
    assert CosineIndex(vectors_df.limit(0)).search(vectors_df, 5).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_neighbours_query_meets_recall_target(spark, scale):
    rows = sorted(
        corpora.read_sample_rows("embeddings", scale), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.nearest_neighbours(spark, get_sample_data_dir(scale)).collect()
    assert (
        verify_and_compute_recall(results, vectors, range(0, len(rows), 50), 5) >= 0.9
    )
