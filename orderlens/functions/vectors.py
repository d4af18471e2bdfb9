"""NumPy helpers for processing batches of vectors in Spark tasks."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Squared distances within this tolerance are ties, resolved to the lower centroid index.
TIE_MARGIN = 1e-13
_PAIRS_PER_BLOCK = 1 << 21


def to_matrix(points: pa.ListArray, dim: int) -> np.ndarray:
    """Convert Arrow lists, each holding one or more points, to a matrix with one row per point."""
    return points.flatten().to_numpy().reshape(-1, dim).astype(np.float64, copy=False)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", matrix, matrix)


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(n_points, n_centroids)``."""
    sq_distances = points @ (-2 * centroids.T)
    sq_distances += squared_norms(centroids)
    sq_distances += squared_norms(points)[:, None]
    return sq_distances


def split_row_blocks(rows: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    """Split rows into blocks to limit distance matrix memory for any number of centroids."""
    block_size = max(_PAIRS_PER_BLOCK // n_centroids, 1)
    return np.split(rows, range(block_size, len(rows), block_size))


def nearest_centre_indices(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    scores = points @ (-2 * centroids.T)
    scores += squared_norms(centroids) + TIE_MARGIN * np.arange(len(centroids))
    return scores.argmin(axis=1)


def cluster_sums(
    points: np.ndarray, centroids: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return one row per cluster: weighted count, squared distance sum and coordinate sums."""
    labels = nearest_centre_indices(points, centroids)
    membership = np.zeros((len(centroids), len(points)))
    membership[labels, np.arange(len(points))] = weights
    sq_distances = squared_norms(points - centroids.take(labels, axis=0))
    return np.column_stack(
        [membership.sum(axis=1), membership @ sq_distances, membership @ points]
    )


def scatter_add_rows(
    matrix: np.ndarray, rows: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Scatter-add the selected rows into ``n_targets`` output rows, one column at a time."""
    sums = [np.bincount(targets, column.take(rows), n_targets) for column in matrix.T]
    return np.column_stack(sums).astype(float, copy=False)


def lookup_term_indices(
    term_lists: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of every in-vocabulary term, in row order."""
    term_ids = (
        pc.index_in(term_lists.flatten(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    rows = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows[term_ids >= 0], term_ids[term_ids >= 0]
