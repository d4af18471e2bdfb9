"""Multi-start k-means on a DataFrame with an array column ``point``.

MLlib's k-means fits one initialisation at a time, does not accept initial centres, and its
initialisation depends on how the rows are partitioned. Here a single pass over the points updates
all runs, and initial centres are sampled from a summary of all points, so the same rows always
produce the same clusters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.vectors import (
    cluster_sums,
    nearest_centre_indices,
    split_row_blocks,
    squared_norms,
    to_matrix,
)
from orderlens.sources.scratch import materialize

MAX_ITERATIONS = 300
# A fit has converged when updating the centres reduces its cost by less than this fraction.
TOLERANCE = 1e-4
_DRAWS_PER_START = 2
_ENOUGH_CELLS = 64
# Most fits converge within this many passes, too few to amortise the cost of packing the points.
_PASSES_BEFORE_PACKING = 3
_POINTS_PER_ROW = 32


@dataclass(frozen=True)
class Clusters:
    """The result of assigning each point to its nearest centre in ``centres``.

    ``cost`` is the sum of squared distances to the cluster ``means``, and ``gain`` is the cost
    reduction from moving the centres to those means. An empty cluster uses its centre as its mean.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    gain: float

    @classmethod
    def from_sums(cls, centres: np.ndarray, sums: np.ndarray) -> "Clusters":
        sizes = sums[:, :1]
        means = np.divide(sums[:, 2:], sizes, out=centres.copy(), where=sizes > 0)
        gain = float(sizes[:, 0] @ squared_norms(means - centres))
        return cls(
            centres, means, sizes[:, 0], max(float(sums[:, 1].sum()) - gain, 0.0), gain
        )

    def settled(self, tolerance: float) -> bool:
        centres_unchanged = np.abs(self.means - self.centres).max() < 1e-13
        return centres_unchanged or self.gain <= tolerance * self.cost

    def without_empty(self) -> "Clusters":
        non_empty = self.sizes > 0
        centres = self.centres[non_empty]
        means = self.means[non_empty]
        sizes = self.sizes[non_empty]
        return Clusters(centres, means, sizes, self.cost, self.gain)


@dataclass(frozen=True)
class CellSummary:
    """The mean and point count of each cell in a coarse partition of the feature space."""

    means: np.ndarray
    sizes: np.ndarray
    # True if there are enough cells to sample initial centres, or a finer grid would add no detail.
    detailed: bool


def summarise(points: DataFrame, n_dims: int, cell_exprs: Sequence[str]) -> CellSummary:
    """Aggregate points by the SQL ``cell_exprs``, whose cardinality the caller must bound."""
    keys = {f"cell_{i}": expression for i, expression in enumerate(cell_exprs)}
    aggregations = aliased_exprs(
        size="count(*)",
        mean=f"array({', '.join(f'avg(point[{i}])' for i in range(n_dims))})",
        uniform="min(xxhash64(point)) = max(xxhash64(point))",
    )
    cells = points.groupBy(*aliased_exprs(**keys)).agg(*aggregations).toArrow()
    # Sort and round so the result does not depend on row or partition order.
    cells = cells.sort_by([(key, "ascending") for key in keys])
    means = to_matrix(cells["mean"].combine_chunks(), n_dims).round(9)
    is_detailed = len(means) >= _ENOUGH_CELLS or all(cells["uniform"].to_pylist())
    return CellSummary(means, cells["size"].to_numpy(), is_detailed)


def summarise_around_points(
    points: DataFrame, n_dims: int, n_cells: int
) -> CellSummary:
    """Sample up to ``n_cells`` points as centres and aggregate all points by nearest centre.

    Unlike a grid, this scales to high dimensions. Centres are sampled by a hash of their
    coordinates, weighted towards frequent points. Sampling can miss small groups, so follow up
    with ``coverage.find_uncovered_centres`` when those matter.
    """
    sampling_key = F.expr(
        "-ln((pmod(xxhash64(point), 1e15d) + 1) / 1e15d) / pow(count, 2)"
    )
    sampled = (
        points.groupBy("point")
        .count()
        .orderBy(sampling_key, "point")
        .limit(n_cells)
        .toArrow()
    )
    if not len(sampled):
        return CellSummary(np.zeros((0, n_dims)), np.zeros(0), True)
    return summarise_around(
        points, to_matrix(sampled["point"].combine_chunks(), n_dims)
    )


def summarise_around(points: DataFrame, centres: np.ndarray) -> CellSummary:
    """Aggregate all points by their nearest centre in ``centres``."""
    (cells,) = _run_assignment_pass(points.select("point"), [centres])
    cells = cells.without_empty()
    return CellSummary(cells.means.round(9), cells.sizes, True)


def run_lloyd(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Clusters]:
    """Run Lloyd's algorithm from each initialisation until convergence or ``max_iterations``."""
    fits: dict[int, Clusters] = {}
    active_runs = dict(enumerate(initial_centres))
    points = points.select("point")
    for iteration in range(max_iterations):
        if not active_runs:
            break
        if iteration == _PASSES_BEFORE_PACKING:
            points = _pack_points(points)
        fits.update(
            zip(active_runs, _run_assignment_pass(points, list(active_runs.values())))
        )
        active_runs = {
            i: fits[i].means for i in active_runs if not fits[i].settled(tolerance)
        }
    return list(fits.values())


def fit_best_kmeans(
    points: DataFrame,
    summary: CellSummary,
    cluster_counts: Sequence[int],
    n_starts: int,
    seed: int,
    tolerance: float = TOLERANCE,
) -> dict[int, Clusters]:
    """Fit k-means from ``n_starts`` initialisations per k and return each k's lowest-cost fit.

    A fit has fewer than k clusters if there are fewer than k distinct points.
    """
    runs = [
        (k, centres)
        for k in cluster_counts
        for centres in _starts(summary, k, n_starts, seed)
    ]
    fits = run_lloyd(points, [centres for _, centres in runs], tolerance=tolerance)
    return {
        k: min(
            (
                fit.without_empty()
                for (n_clusters, _), fit in zip(runs, fits)
                if n_clusters == k
            ),
            key=lambda fit: (-len(fit.sizes), float(f"{fit.cost:.9e}")),
        )
        for k in cluster_counts
    }


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the ``cluster`` nearest to ``point`` and the ``distance`` to it, as a struct."""

    @F.arrow_udf("cluster int, distance double")
    def assign_clusters(points: pa.Array) -> pa.Array:
        matrix = to_matrix(points, centres.shape[1])
        blocks = split_row_blocks(matrix, len(centres))
        labels = np.concatenate(
            [nearest_centre_indices(block, centres) for block in blocks]
        ).astype(np.int32)
        distances = np.sqrt(squared_norms(matrix - centres[labels]))
        return pa.StructArray.from_arrays([labels, distances], ["cluster", "distance"])

    return assign_clusters("point")


def _pack_points(points: DataFrame) -> DataFrame:
    """Pack multiple points into each row, since per-row overhead dominates the cost of a pass."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            offsets = column.offsets.to_numpy()
            packed_offsets = np.append(offsets[:-1:_POINTS_PER_ROW], offsets[-1])
            yield pa.record_batch(
                {"point": pa.ListArray.from_arrays(packed_offsets, column.values)}
            )

    return materialize(points.mapInArrow(pack, points.schema.toNullable()))


def _run_assignment_pass(
    points: DataFrame, centre_sets: list[np.ndarray]
) -> list[Clusters]:
    """Assign points to clusters for all runs in one pass. Tasks emit only per-cluster sums."""
    n_dims = centre_sets[0].shape[1]
    shape = (sum(map(len, centre_sets)), n_dims + 2)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for block in split_row_blocks(
                to_matrix(batch.column(0), n_dims), max(map(len, centre_sets))
            ):
                sums += np.vstack(
                    [cluster_sums(block, centres) for centres in centre_sets]
                )
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = points.mapInArrow(compute_partial_sums, "slot long, value double")
    flat_indices, totals = partial_sums.groupBy("slot").sum("value").toArrow().columns
    sums = np.zeros(shape)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    sums_per_run = np.split(
        sums, np.cumsum([len(centres) for centres in centre_sets[:-1]], dtype=int)
    )
    return list(map(Clusters.from_sums, centre_sets, sums_per_run))


def _starts(summary: CellSummary, k: int, n_starts: int, seed: int) -> list[np.ndarray]:
    """Sample initial centres and refine them on the summary, saving most passes over the points.

    Initialisations that converge to the same centres would give the same fit and are deduplicated.
    """
    rng = np.random.default_rng([seed, k])
    unique_centre_sets = {}
    for _ in range(n_starts):
        candidate_fits = (
            fit_kmeans_on_summary(summary, _init_kmeans_plus_plus(summary, k, rng))
            for _ in range(_DRAWS_PER_START)
        )
        centres = np.unique(
            min(candidate_fits, key=lambda fit: fit.cost).means.round(9), axis=0
        )
        unique_centre_sets[centres.tobytes()] = centres
    return list(unique_centre_sets.values())


def _init_kmeans_plus_plus(
    summary: CellSummary, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` well-separated cells using greedy k-means++ (Arthur and Vassilvitskii)."""
    cells, sizes = summary.means, summary.sizes
    selected = [rng.choice(len(cells), p=sizes / sizes.sum())]
    costs = sizes * squared_norms(cells - cells[selected[0]])
    while len(selected) < k and costs.sum() > 0:
        candidates = rng.choice(
            len(cells), size=2 + int(np.log(k)), p=costs / costs.sum()
        )
        candidate_costs = np.minimum(
            costs, sizes * squared_norms(cells - cells[candidates, None])
        )
        best = candidate_costs.sum(axis=1).argmin()
        selected.append(candidates[best])
        costs = candidate_costs[best]
    return cells[selected]


def fit_kmeans_on_summary(summary: CellSummary, centres: np.ndarray) -> Clusters:
    """Run k-means locally on the summary's cell means, weighted by cell size."""
    for _ in range(MAX_ITERATIONS):
        fit = Clusters.from_sums(
            centres, cluster_sums(summary.means, centres, summary.sizes)
        )
        if fit.settled(0):
            break
        centres = fit.means
    return fit
