"""Suffix sorting by mergesort, with comparisons in logarithmic time.

Prefix sums of a polynomial hash give constant-time substring equality checks. Binary search then
finds the longest common prefix (LCP) of two suffixes, and the next byte orders them. Hashes can
collide, so the result is verified against the raw bytes and the sort retried with a new base if wrong.
"""

import random
from typing import NamedTuple

import numpy as np

from orderlens.llm.arrays import positions_in_runs, concat_ranges

# A prime small enough for the product of two hashes to fit in 64 bits.
MODULUS = (1 << 31) - 1


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and each one's LCP length with its predecessor (``shared``).

    The LCP length is -1 for the first suffix of each group.
    """

    order: np.ndarray
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, based on its group and first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shared < length)
        return class_ids


class SuffixSorter:
    """Sorts successive batches of suffixes, switching to a new hash base after a collision."""

    def __init__(self, base: int = 1_000_003):
        self.base = base
        self._powers = np.ones(1, np.int64)

    def sort(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
    ) -> SuffixArray:
        """Stably sort the suffixes ``data[start:end]`` within each run of equal ``groups``."""
        positions = positions_in_runs(groups)
        non_first_idx = np.flatnonzero(positions)
        while True:
            suffixes = _HashedSuffixes(
                data, starts, ends, self._powers_for(len(data) + 1)
            )
            order = _mergesort(suffixes, positions)
            adjacent_pairs = order[non_first_idx - 1], order[non_first_idx]
            lcp = np.full(len(order), -1)
            lcp[non_first_idx] = suffixes.common_length(*adjacent_pairs)
            if suffixes.verify(*adjacent_pairs, lcp[non_first_idx]):
                return SuffixArray(order, lcp)
            self.base = random.Random(self.base).randrange(256, MODULUS)
            self._powers = self._powers[:1]

    def _powers_for(self, count: int) -> np.ndarray:
        while len(self._powers) < count:
            step = pow(self.base, len(self._powers), MODULUS)
            self._powers = np.concatenate([self._powers, self._powers * step % MODULUS])
        return self._powers


class _HashedSuffixes:
    """Vectorized pairwise comparisons of suffixes, identified by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: np.ndarray
    ):
        self.data = np.append(data, np.uint8(0))
        self.starts = starts
        self.lengths = ends - starts
        self.scales = powers[starts]
        self.prefixes = np.zeros(len(data) + 1, np.int64)
        np.cumsum(powers[: len(data)] * data % MODULUS, out=self.prefixes[1:])

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find each pair's LCP length by binary search, probing the full length first."""
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self.lengths[left], self.lengths[right])
        active, probe = np.arange(len(left)), high.copy()
        while len(active):
            is_equal = self._same_hash(left[active], right[active], probe)
            low[active[is_equal]] = probe[is_equal]
            high[active[~is_equal]] = probe[~is_equal] - 1
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active] + 1) // 2
        return low

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_length(left, right)
        return self._byte(left, lcp) <= self._byte(right, lcp)

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that all pairs are in order and their ``lcp`` is exact."""
        left_bytes, right_bytes = (
            self.data[concat_ranges(self.starts[i], lcp)] for i in (left, right)
        )
        smaller = self._byte(left, lcp)
        larger = self._byte(right, lcp)
        return np.array_equal(left_bytes, right_bytes) and bool(
            np.all((smaller < larger) | (smaller < 0))
        )

    def _same_hash(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        left_hash = self._sum(left, length)
        right_hash = self._sum(right, length)
        return (
            left_hash * self.scales[right] - right_hash * self.scales[left]
        ) % MODULUS == 0

    def _sum(self, suffix: np.ndarray, length: np.ndarray) -> np.ndarray:
        start = self.starts[suffix]
        return (self.prefixes[start + length] - self.prefixes[start]) % MODULUS

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at ``offset`` in each suffix, or -1 at the end of the suffix."""
        values = self.data[self.starts[suffix] + offset].astype(np.int16)
        return np.where(offset < self.lengths[suffix], values, -1)


def _mergesort(suffixes: _HashedSuffixes, positions: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized across all groups.

    Each element of a right run is inserted into the left run by binary search. The left run's last
    element is probed first, so runs of equal suffixes need only one comparison.
    """
    order = np.arange(len(positions))
    width = 1
    while len(right_idx := np.flatnonzero(positions & width)):
        high = right_idx - positions[right_idx] % width
        low = high - width
        active = np.arange(len(right_idx))
        probe = high - 1
        while len(active):
            is_after = suffixes.in_order(order[probe], order[right_idx[active]])
            low[active[is_after]] = probe[is_after] + 1
            high[active[~is_after]] = probe[~is_after]
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active]) // 2
        sort_keys = 2 * np.arange(len(order)) + 1
        sort_keys[right_idx] = 2 * low
        order = order[sort_keys.argsort(kind="stable")]
        width *= 2
    return order
