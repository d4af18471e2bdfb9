"""Shared vector search utilities: vector validation, tiled search and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from orderlens.llm.arrays import list_lengths

# Block sizes are broadcast, so the number of blocks per index must be capped.
MAX_BLOCKS = 1 << 20

TileSearch = Callable[[pa.Table, pa.Table], pa.Table]


def get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one ``vector`` per ``id``, dropping null ids and null or non-finite vectors.

    Duplicate ids are resolved by keeping the smallest vector.
    """
    points = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_points = points.filter(F.isnotnull("id") & is_finite)
    return valid_points.groupBy("id").agg(F.min("vector").alias("vector"))


def sample(points: DataFrame, n_points: int, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_points`` points deterministically by id hash."""
    candidates = points.filter(
        F.pmod(F.xxhash64("id"), F.lit(max(n_points, 1))) < 2 * sample_size + 32
    )
    return candidates.orderBy(F.hash("id"), "id").limit(sample_size)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_dims: int, dtype: type = np.float64
) -> np.ndarray:
    """Return one row per vector, zero-padded to the longest vector and to at least ``min_dims``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    value_mask = (
        np.arange(max(min_dims, max_dimension(vectors)))
        < list_lengths(vectors)[:, None]
    )
    matrix = np.zeros(value_mask.shape, dtype)
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def search_tiles(
    index: DataFrame,
    queries: DataFrame,
    search_fn: TileSearch,
    score_type: str,
    tile_rows: int,
) -> DataFrame:
    """Search the indexed vectors in each ``block`` with the queries routed to that block.

    A block with more than ``tile_rows`` rows on either side is hash-partitioned by id into a grid
    of tiles, with each query-vector pair in exactly one tile. This limits each task to roughly
    ``tile_rows`` rows per side in memory, regardless of block skew.
    """

    def count_splits(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("block").agg(
            F.ceil(F.count("*") / tile_rows).cast("int").alias(axis)
        )

    grid_sizes = F.broadcast(
        count_splits(index, "rows").join(count_splits(queries, "columns"), "block")
    )

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        tile_coords = {
            hash_axis: F.pmod(F.hash("id"), hash_axis),
            replica_axis: F.expr(f"explode(sequence(0, {replica_axis} - 1))"),
        }
        tiled_df = df.join(grid_sizes, "block").withColumns(tile_coords)
        return tiled_df.toDF(*tiled_df.columns).groupBy("block", "rows", "columns")

    tiles = group_by_tile(index, "rows", "columns").cogroup(
        group_by_tile(queries, "columns", "rows")
    )
    return tiles.applyInArrow(search_fn, f"query_id long, id long, score {score_type}")


def top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query by descending score, breaking ties by id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def require_positive(**settings: int) -> None:
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be positive.")
