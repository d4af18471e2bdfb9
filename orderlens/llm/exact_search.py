"""Exact top-k inner product search, using cover trees over both queries and data.

Both trees share a top level of sampled centres that partitions queries and data into cells; tasks
build the lower levels. Each query first searches its own cell to get a lower bound on its kth best
score. It is then routed only to cells whose covering radius allows that score. The amount of
pruning depends on how clustered the vectors are, but the result is always exact.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlens.functions.expressions import union_with_label
from orderlens.functions.vectors import nearest_centre_indices, squared_norms
from orderlens.llm import vector_search
from orderlens.llm.cover_tree import Balls, CoverTree, DualTreeSearch, Points, net
from orderlens.llm.vector_search import to_padded_matrix, get_valid_vectors
from orderlens.sources.scratch import materialize_to_parquet

# Cell centres are selected on the driver from a bounded sample and sent to every task.
MAX_CELLS = 1024
_SAMPLE_PER_CELL = 16

_GROUP_QUERIES = 32


def quantize(vector_column: str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null for non-finite components."""

    def quantize_component(x: Column) -> Column:
        x = x.cast("double")
        return F.when(F.abs(x) < float("inf"), F.floor(x * scale))

    return F.transform(vector_column, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, id and ``score`` for up to ``k`` best matches per query.

    A query never matches its own id, and ties are broken by smaller id. Scores are exact integers
    if both inputs hold integer vectors, and doubles otherwise.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Ids are
    deduplicated, keeping the smallest vector. Shorter vectors are zero-padded, and other columns
    are ignored. ``tile_rows`` limits memory use per task and does not affect the result.
    """
    vector_search.require_positive(k=k, tile_rows=tile_rows)
    inputs = [get_valid_vectors(df, id_column, vector_column) for df in (queries, data)]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    dtype, score_type = (np.int64, "long") if is_integral else (np.float64, "double")
    points = materialize_to_parquet(
        union_with_label(dict(zip(("queries", "data"), inputs)), "side")
    )
    n_points, width = points.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    centres = _select_cell_centres(
        points, n_points, width, min(n_points // tile_rows + 1, MAX_CELLS)
    )
    points = materialize_to_parquet(_with_cells(points, centres))
    queries = points.filter("side = 'queries'").select("block", "id", "vector")
    data = points.filter("side = 'data'")

    def to_points(tile: pa.Table) -> Points:
        return Points(
            tile["id"].to_numpy(), to_padded_matrix(tile["vector"], width, dtype)
        )

    def search_tile(data_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        min_scores = query_tile["floor"].to_numpy()
        matches = DualTreeSearch(
            to_points(query_tile), to_points(data_tile), k, min_scores
        ).run()
        return pa.table(list(matches), names=["query_id", "id", "score"])

    def search(routed_queries: DataFrame) -> DataFrame:
        candidates = data.select("block", "id", "vector")
        return vector_search.search_tiles(
            candidates, routed_queries, search_tile, score_type, tile_rows
        )

    default_bound = F.lit(-np.inf)
    own_cell_matches = materialize_to_parquet(
        vector_search.top_k(search(queries.withColumn("floor", default_bound)), k)
    )
    kth_scores = own_cell_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "double(score) AS floor"
    )
    bounded_queries = queries.join(kth_scores, "id", "left").withColumn(
        "floor", F.coalesce("floor", default_bound)
    )
    radii = np.zeros(len(centres))
    for cell, radius in data.groupBy("block").max("distance").collect():
        radii[cell] = radius
    other_cell_matches = search(
        _route_queries(materialize_to_parquet(bounded_queries), Balls(centres, radii))
    )
    ranked = vector_search.top_k(
        own_cell_matches.drop("rank").unionByName(other_cell_matches), k
    )
    return ranked.withColumnRenamed("id", id_column)


def _select_cell_centres(
    points: DataFrame, n_points: int, width: int, n_cells: int
) -> np.ndarray:
    sample = vector_search.sample(
        points, n_points, n_cells * _SAMPLE_PER_CELL
    ).toArrow()
    vectors = (
        to_padded_matrix(sample["vector"], width)
        if len(sample)
        else np.zeros((1, width))
    )
    return vectors[net(vectors, n_cells)[0]]


def _with_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of each point's nearest centre as ``block``, and the ``distance`` to it."""

    def nearest_centre(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors, centres.shape[1])
        cells = nearest_centre_indices(matrix, centres).astype(np.int32)
        distances = np.sqrt(squared_norms(matrix - centres[cells]))
        return pa.StructArray.from_arrays([cells, distances], ["block", "distance"])

    assignment = F.arrow_udf(nearest_centre, "block int, distance double")("vector")
    return points.select("*", F.inline(F.array(assignment)))


def _route_queries(queries: DataFrame, cells: Balls) -> DataFrame:
    """Replicate each query to the other cells not pruned by its leaf's bound or its own bound."""

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_padded_matrix(batch["vector"], cells.centres.shape[1])
            min_scores = batch["floor"].to_numpy()
            own_cells = batch["block"].to_numpy()
            tree = CoverTree(vectors, _GROUP_QUERIES)
            for leaf in tree.leaves():
                group = tree.members([leaf])
                leaf_bounds = tree.balls.take([leaf]).best_scores(cells)[0]
                candidate_cells = np.flatnonzero(
                    leaf_bounds >= min_scores[group].min()
                ).astype(np.int32)
                query_bounds = Balls(vectors[group], np.zeros(len(group))).best_scores(
                    cells.take(candidate_cells)
                )
                is_candidate = query_bounds >= min_scores[group, None]
                query_indices, cell_indices = np.nonzero(
                    is_candidate & (candidate_cells != own_cells[group, None])
                )
                replicated = batch.select(["id", "vector", "floor"]).take(
                    group[query_indices]
                )
                yield replicated.append_column(
                    "block", pa.array(candidate_cells[cell_indices])
                )

    base_schema = f"id long, vector {queries.schema['vector'].dataType.simpleString()}"
    return queries.mapInArrow(route_queries, f"{base_schema}, floor double, block int")
