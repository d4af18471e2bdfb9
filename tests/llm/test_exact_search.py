import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import queries, queries_sql
from orderlens.llm.cover_tree import CoverTree, DualTreeSearch, Points, inner_products
from orderlens.llm.exact_search import quantize, top_inner_products
from tests.llm import corpora
from tests.support import assert_tables_equal, get_sample_data_dir


def generate_clustered_vectors(seed, count, dim, std_dev):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (30, dim))
    return rng.normal(rng.choice(centres, count), std_dev).astype(np.int64)


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_k_ids = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id
        ][:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k_ids, 1)]
    return rows


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(0, 2000, 5, 10)
    tree = CoverTree(points, 10)
    assert sorted(tree.members(tree.leaves())) == list(range(2000))
    for node, (centre, radius) in enumerate(zip(*tree.balls)):
        assert np.linalg.norm(
            points[tree.members([node])] - centre, axis=1
        ).max() == pytest.approx(radius)
        if len(children := tree.children([node])):
            centres, radii = tree.balls.take(children)
            distance_matrix = np.linalg.norm(centres[:, None] - centres, axis=2)
            sibling_distances = distance_matrix[np.triu_indices(len(children), 1)]
            assert (
                np.array_equal(centres[0], centre)
                and sibling_distances.min() >= radii.max()
            )


@pytest.mark.parametrize(
    "width, spread, most_scored", [(8, 3, 0.15), (2, 0, 0.3), (40, 100, 1)]
)
def test_dual_tree_search_is_exact_and_prunes_clustered_data(
    width, spread, most_scored
):
    vectors = generate_clustered_vectors(1, 20_000, width, spread)
    query_ids = np.arange(0, 20_000, 40)
    points = Points(np.arange(len(vectors)), vectors)
    search = DualTreeSearch(
        Points(query_ids, vectors[query_ids]),
        points,
        7,
        np.full(len(query_ids), -np.inf),
        12,
    )
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force_knn(vectors, query_ids, 7)
    ]
    assert sorted(zip(*search.run())) == sorted(expected)
    assert search.n_scored <= most_scored * len(query_ids) * len(vectors)


def test_large_integer_products_are_exact_or_saturate():
    left = np.array([[2**31 + 1, 1]])
    right = np.array([[2**31 + 1, 2], [2**40, 0], [-(2**40), 0]])
    assert inner_products(left, right).tolist() == [
        [(2**31 + 1) ** 2 + 2, 2**63 - 1, -(2**63)]
    ]


@pytest.mark.parametrize("component", [pa.int64(), pa.float64()])
def test_search_handles_many_cells_and_skewed_data(spark, component):
    vectors = generate_clustered_vectors(2, 1500, 6, 20)
    vectors[::3] = vectors[0]
    vectors_df = corpora.vectors(spark, enumerate(vectors.tolist()), component)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 20, tile_rows=64
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        vectors, range(0, 1500, 5), 20
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.01]),
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, [0.5, 0.0, 9.0]),
        (3, []),
        (4, [-1.0, 1.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [1.0, -math.inf]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = corpora.with_conflicting_columns(
        corpora.vectors(spark, rows, pa.float32()), "vector", "score"
    )
    vectors_df = vectors_df.withColumn("embedding", quantize("embedding", 64))
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (0, 5, 6, 7, 8) OR vec_id IS NULL"), vectors_df, 20
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 2048),
        (0, 3, 3, 0),
        (0, 4, 4, -4160),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert (
        top_inner_products(vectors_df.limit(0), vectors_df.limit(0), 3).collect() == []
    )


def test_exact_top_k_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings",
            pa.Table.from_pylist(corpora.read_sample_rows("embeddings", "sf0.1")),
        )
        expected = pa.table(connection.sql(queries_sql.EXACT_TOP_K_SQL))
    assert_tables_equal(
        queries.exact_top_k(spark, get_sample_data_dir("sf0.1")), expected
    )
