"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015). Each hash applies a pseudorandom rotation to a unit vector, using three rounds of
sign flips and fast Hadamard transforms, and returns the signed axis nearest to the result.
"""

import numpy as np

from orderlens.functions.vectors import squared_norms

_ROUNDS = 3

# Vectors are zero-padded to this width, as fewer dimensions give too few distinct pseudo-rotations.
_MIN_WIDTH = 16


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.sqrt(squared_norms(vectors))[:, None]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Hadamard transform to each column. The length must be a power of two."""
    width, stride = len(columns), 1
    result = np.multiply(columns, width**-0.5, order="C")
    while stride < width:
        upper, lower = result.reshape(
            width // stride // 2, 2, stride * columns.shape[1]
        ).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2
    return result


class HashTables:
    """Independent LSH tables, each concatenating hashes into a bucket id of ``bits`` bits.

    A table's last hash uses only as many axes as the remaining bits can encode. Bucket ids are
    unique across tables: the id modulo the number of tables is the table index.
    """

    def __init__(self, dimensions: int, n_tables: int, bits: int, seed: int):
        self.width = max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)
        self.n_tables = n_tables
        n_full_hashes, remaining_bits = divmod(
            max(bits, self.width.bit_length()), self.width.bit_length()
        )
        self._axes = [self.width] * n_full_hashes + (
            [1 << remaining_bits - 1] if remaining_bits else []
        )
        shape = (len(self._axes), n_tables, _ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def affinities(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return one array of affinity scores per hash, indexed by vector, table and signed axis.

        Affinity is the rotated coordinate times the typical one of vectors hashed to that axis.
        Summed over a table's hashes, it ranks buckets by their probability of holding a neighbour.
        """
        unit_vectors = normalize_vectors(vectors).T[: self.width].astype(np.float32)
        hash_affinities = []
        for n_axes, signs in zip(self._axes, self._signs):
            rotated = np.stack(
                [
                    _rotate(unit_vectors, table_signs)[:n_axes].T
                    for table_signs in signs
                ],
                axis=1,
            )
            expected_max = np.float32(np.sqrt(2 * np.log(2 * n_axes)) - 0.5)
            hash_affinities.append(
                np.concatenate([rotated, -rotated], axis=2) * expected_max
            )
        return hash_affinities

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in every table."""
        codes = np.zeros((len(vectors), self.n_tables), np.int64)
        for affinity in self.affinities(vectors):
            codes = codes * affinity.shape[2] + affinity.argmax(axis=2)
        return codes * self.n_tables + np.arange(self.n_tables)

    def probes(self, affinities: list[np.ndarray], threshold: float) -> np.ndarray:
        """Return the buckets to probe for one vector: its own and any with affinity >= threshold."""
        slack = np.maximum(
            sum(scores.max(axis=1) for scores in affinities) - threshold, 0
        )
        table = np.arange(self.n_tables)
        codes = np.zeros(self.n_tables, np.int64)
        for affinity in affinities:
            remaining_slack = (
                slack[:, None] - (affinity.max(axis=1, keepdims=True) - affinity)[table]
            )
            probe, axis = np.nonzero(remaining_slack >= 0)
            table = table[probe]
            slack = remaining_slack[probe, axis]
            codes = codes[probe] * affinity.shape[1] + axis
        return codes * self.n_tables + table

    def thresholds_to_find(
        self, vectors: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return the highest threshold at which each vector probes its paired neighbour's bucket."""
        total_affinity, same_bucket = 0.0, True
        for affinity, neighbour_affinity in zip(
            self.affinities(vectors), self.affinities(neighbours)
        ):
            axis = neighbour_affinity.argmax(axis=2)
            total_affinity += np.take_along_axis(affinity, axis[:, :, None], axis=2)[
                :, :, 0
            ]
            same_bucket &= affinity.argmax(axis=2) == axis
        return np.where(same_bucket, np.inf, total_affinity).max(axis=1)


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for round_signs in signs:
        columns = hadamard_transform(columns * round_signs)
    return columns
