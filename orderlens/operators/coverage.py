"""Find groups of points that no cell covers, and compute cell statistics over all points.

Distances are computed on the executors between row blocks and the broadcast cell centres. Unlike
locality-sensitive hashing, this never misses a pair, and the full cross join is never materialized.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.vectors import (
    split_row_blocks,
    pairwise_squared_distances,
    squared_norms,
    scatter_add_rows,
    to_matrix,
)
from orderlens.operators.clustering import nearest_centre
from orderlens.sources.scratch import materialize

# Limits memory use per pass. Passes continue until every uncovered point has been evaluated.
SEEDS_PER_PASS = 2048


def find_uncovered_centres(
    points: DataFrame,
    centres: np.ndarray,
    radius: float,
    min_size: int,
    seeds_per_pass: int = SEEDS_PER_PASS,
) -> np.ndarray:
    """Return new centres for groups of points farther than ``radius`` from all existing centres.

    Once these are added, no uncovered point has ``min_size`` uncovered points within ``radius``,
    counting itself and its duplicates. Isolated points get no centre, however many there are.
    """
    n_dims = centres.shape[1]

    def sum_neighbours(
        block: np.ndarray, counts: np.ndarray, sq_distances: np.ndarray
    ) -> np.ndarray:
        return (sq_distances <= radius**2).T @ np.column_stack(
            [counts, counts[:, None] * block]
        )

    point_counts = (
        _filter_uncovered_points(points.select("point"), centres, radius)
        .groupBy("point")
        .count()
    )
    uncovered = materialize(
        point_counts.withColumn("turn", F.expr("sha2(string(point), 256)"))
    )
    new_centres, cursor = [], ""
    while True:
        pending = uncovered.filter(F.col("turn") > cursor)
        seed_batch = pending.orderBy("turn").limit(seeds_per_pass).toArrow()
        if not len(seed_batch):
            break
        seeds = to_matrix(seed_batch["point"].combine_chunks(), n_dims)
        batch_centres = _select_separated_centres(
            seeds,
            _sum_per_centre(uncovered, seeds, n_dims + 1, sum_neighbours),
            radius,
            min_size,
        )
        new_centres.extend(batch_centres)
        if len(seed_batch) < seeds_per_pass:
            break
        # Keep seeds with too few neighbours, as they may be neighbours of a later seed.
        cursor = max(seed_batch["turn"].to_pylist())
        if len(batch_centres):
            uncovered = materialize(
                _filter_uncovered_points(uncovered, batch_centres, radius)
            )
    return np.reshape(new_centres, (-1, n_dims))


def append_cells(
    points: DataFrame, cells: np.ndarray, new_cells: np.ndarray, radius: float
) -> np.ndarray:
    """Append ``new_cells``, recentring each on the mean of its assigned points within ``radius``.

    This shifts a cell on the edge of a large group towards it, avoiding a spurious density peak.
    """

    def sum_assigned_points(
        block: np.ndarray, counts: np.ndarray, sq_distances: np.ndarray
    ) -> np.ndarray:
        labels = sq_distances.argmin(axis=1)
        assigned_rows = np.flatnonzero(
            (labels >= n_existing) & (sq_distances.min(axis=1) <= radius**2)
        )
        return scatter_add_rows(
            np.column_stack([counts, block]),
            assigned_rows,
            labels[assigned_rows],
            sq_distances.shape[1],
        )

    n_existing = len(cells)
    cells = np.vstack([cells, new_cells])
    sums = _sum_per_centre(
        points.withColumn("count", F.lit(1)),
        cells,
        cells.shape[1] + 1,
        sum_assigned_points,
    )
    return np.divide(sums[:, 1:], sums[:, :1], out=cells, where=sums[:, :1] > 0).round(
        9
    )


def estimate_densities(
    points: DataFrame, centres: np.ndarray, radius: float
) -> np.ndarray:
    """Return the unnormalised Gaussian kernel density at each centre (bandwidth ``radius / 2``)."""

    def sum_kernel_weights(
        block: np.ndarray, counts: np.ndarray, sq_distances: np.ndarray
    ) -> np.ndarray:
        return np.exp(-2 * sq_distances / radius**2).T @ counts[:, None]

    return _sum_per_centre(
        points.withColumn("count", F.lit(1)), centres, 1, sum_kernel_weights
    )[:, 0].round(6)


def find_nearest_earlier_centres(
    spark: SparkSession, centres: np.ndarray, radius: float
) -> np.ndarray:
    """Return the index of each centre's nearest earlier centre within ``radius``, else its own."""
    broadcast_centres = spark.sparkContext.broadcast(centres)

    def find_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = broadcast_centres.value
        for batch in batches:
            for indices in split_row_blocks(batch.column(0).to_numpy(), len(cells)):
                sq_distances = pairwise_squared_distances(cells[indices], cells)
                sq_distances[np.arange(len(cells)) >= indices[:, None]] = np.inf
                parents = np.where(
                    sq_distances.min(axis=1) <= radius**2,
                    sq_distances.argmin(axis=1),
                    indices,
                )
                yield pa.record_batch({"cell": indices, "parent": parents})

    parent_links = spark.range(len(centres)).mapInArrow(
        find_parents, "cell long, parent long"
    )
    return parent_links.toArrow().sort_by("cell")["parent"].to_numpy()


def _filter_uncovered_points(
    points: DataFrame, centres: np.ndarray, radius: float
) -> DataFrame:
    return points.filter(nearest_centre(centres)["distance"] > radius)


def _select_separated_centres(
    seeds: np.ndarray, sums: np.ndarray, radius: float, min_size: int
) -> np.ndarray:
    """Greedily select neighbourhood means by descending size, skipping already covered seeds."""
    sizes, means = sums[:, 0], []
    is_eligible = sizes >= min_size
    for seed_index in np.argsort(-sizes, kind="stable"):
        if is_eligible[seed_index]:
            means.append((sums[seed_index, 1:] / sizes[seed_index]).round(9))
            is_eligible &= squared_norms(seeds - means[-1]) > radius**2
    return np.reshape(means, (-1, seeds.shape[1]))


def _sum_per_centre(
    points: DataFrame, centres: np.ndarray, n_values: int, block_fn: Callable
) -> np.ndarray:
    """Sum ``block_fn(block, counts, sq_distances)`` over blocks, giving ``n_values`` per centre."""
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres)
    shape = (len(centres), n_values)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = broadcast_centres.value
        sums = np.zeros(shape)
        for batch in batches:
            columns = (
                to_matrix(batch["point"], cells.shape[1]),
                batch["count"].to_numpy(),
            )
            for block, counts in zip(
                *(split_row_blocks(column, len(cells)) for column in columns)
            ):
                sums += block_fn(
                    block, counts, pairwise_squared_distances(block, cells)
                )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    partial_sums = points.select("point", "count").mapInArrow(
        compute_partial_sums, "slot long, value double"
    )
    flat_indices, totals = partial_sums.groupBy("slot").sum("value").toArrow().columns
    sums = np.zeros(shape)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return sums
