"""Cover trees and dual-tree maximum inner product search.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram,
"Dual-tree Fast Exact Max-kernel Search" (2014).
"""

from typing import NamedTuple

import numpy as np

from orderlens.functions.vectors import squared_norms
from orderlens.llm.arrays import lengths_to_offsets, positions_in_runs, concat_ranges

_MAX_CHILDREN = 16

# Leaves are scored in batches of about this many points; pruning bounds tighten after each batch.
_POINTS_PER_BATCH = 1024

# Relative tolerance used to widen the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


class Balls(NamedTuple):
    """Bounding balls, each defined by a centre and a covering radius."""

    centres: np.ndarray
    radii: np.ndarray

    def take(self, indices: np.ndarray | list[int]) -> "Balls":
        return Balls(self.centres[indices], self.radii[indices])

    def best_scores(self, other: "Balls") -> np.ndarray:
        """Return an inner product upper bound for each pair of balls in ``self`` and ``other``."""
        norms, other_norms = (
            np.sqrt(squared_norms(balls.centres)) for balls in (self, other)
        )
        max_norm_products = np.outer(norms + self.radii, other_norms + other.radii) * (
            1 + _TOLERANCE
        )
        return (
            self.centres @ other.centres.T
            + max_norm_products
            - np.outer(norms, other_norms)
        )


def net(
    points: np.ndarray, max_centres: int, shrink: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal from point 0 and assign each point to the nearest.

    The centres are further apart than any point is from its assigned centre. Selection stops at
    ``max_centres``, or once the covering radius falls to ``shrink`` times its initial value.
    """
    sq_distances = squared_norms(points - points[0])
    target_sq_radius = sq_distances.max() * shrink**2
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    while len(centres) < max_centres and sq_distances.max() > target_sq_radius:
        centres.append(sq_distances.argmax())
        new_sq_distances = squared_norms(points - points[centres[-1]])
        nearest[new_sq_distances < sq_distances] = len(centres) - 1
        sq_distances = np.minimum(sq_distances, new_sq_distances)
    return np.array(centres), nearest


class CoverTree:
    """A hierarchy of nested epsilon-nets that stores the actual covering radius of each node.

    A node's children form a net of its points at half its radius; the first shares its centre.
    In high dimensions such a net would contain nearly all points, so a coarser one is used.
    Node 0 is the root, and each node's points are a contiguous range of ``order``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        points = points.astype(np.float64)
        self.order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        n_children = []
        for start, end in spans:
            node_points = points[self.order[start:end]]
            radii.append(np.sqrt(squared_norms(node_points - node_points[0]).max()))
            fanout = min(-(-len(node_points) // leaf_size), _MAX_CHILDREN)
            if fanout == 1:
                child_offsets = [start]
            elif radii[-1] == 0:
                child_offsets = np.linspace(start, end, fanout + 1).astype(np.int64)
            else:
                centres, nearest = net(node_points, fanout, shrink=0.5)
                sort_order = np.lexsort(
                    (centres[nearest] != np.arange(len(node_points)), nearest)
                )
                self.order[start:end] = self.order[start:end][sort_order]
                child_offsets = start + lengths_to_offsets(np.bincount(nearest))
            n_children.append(len(child_offsets) - 1)
            spans += zip(child_offsets[:-1], child_offsets[1:])
        self._starts, ends = np.array(spans).T
        self.sizes = ends - self._starts
        self.balls = Balls(points[self.order[self._starts]], np.array(radii))
        self.n_children = np.array(n_children)
        self._first_children = 1 + lengths_to_offsets(self.n_children)

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return concat_ranges(self._first_children[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return self.order[concat_ranges(self._starts[nodes], self.sizes[nodes])]

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.n_children == 0)


class Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray


class DualTreeSearch:
    """Top-``k`` inner product search that skips each query's own id and breaks ties by smaller id.

    ``min_scores`` are known lower bounds on each query's kth best score, or negative infinity.
    A node pair is pruned if its upper bound is below the smallest of these in the query node.
    """

    def __init__(
        self,
        queries: Points,
        data: Points,
        k: int,
        min_scores: np.ndarray,
        leaf_size: int = 128,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = min_scores.copy()
        self._query_tree = CoverTree(queries.vectors, leaf_size)
        self._data_tree = CoverTree(data.vectors, leaf_size)
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, data ids and scores."""
        results, stack = [], [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes, bounds = self._descend(query_node, data_nodes)
            if self._query_tree.n_children[query_node]:
                stack += [
                    (child, data_nodes)
                    for child in self._query_tree.children([query_node])
                ]
            else:
                results.append(
                    self._score_leaves(
                        self._query_tree.members([query_node]), data_nodes, bounds
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))

    def _descend(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data nodes and expand the rest, down to the query node's scale or to the leaves."""
        tree = self._data_tree
        query_ball = self._query_tree.balls.take([query_node])
        min_score = self._floors[self._query_tree.members([query_node])].min()
        scale = query_ball.radii[0] if self._query_tree.n_children[query_node] else 0
        while True:
            bounds = query_ball.best_scores(tree.balls.take(data_nodes))[0]
            data_nodes = data_nodes[bounds >= min_score]
            bounds = bounds[bounds >= min_score]
            should_expand = (tree.n_children[data_nodes] > 0) & (
                tree.balls.radii[data_nodes] >= scale
            )
            if not should_expand.any():
                return data_nodes, bounds
            data_nodes = np.concatenate(
                [data_nodes[~should_expand], tree.children(data_nodes[should_expand])]
            )

    def _score_leaves(
        self, query_indices: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> tuple:
        """Score a query leaf against data leaves, highest bound first, until the rest are pruned."""
        query_ids, vectors = (column[query_indices] for column in self._queries)
        min_scores = self._floors[query_indices]
        k = self._k
        query_rows, ids, scores = (
            np.empty(0, dtype) for dtype in (np.int64, np.int64, vectors.dtype)
        )
        pending = np.argsort(-bounds, kind="stable")
        while len(pending := pending[bounds[pending] >= min_scores.min()]):
            batch_size = (
                self._data_tree.sizes[leaves[pending]]
                .cumsum()
                .searchsorted(_POINTS_PER_BATCH)
                + 1
            )
            data_indices = self._data_tree.members(leaves[pending[:batch_size]])
            pending = pending[batch_size:]
            products = inner_products(vectors, self._data.vectors[data_indices])
            self.n_scored += products.size
            if len(data_indices) > k and np.isneginf(min_scores).any():
                min_scores = np.maximum(
                    min_scores, np.partition(products, -k - 1)[:, -k - 1]
                )
            row, column = np.nonzero(products >= min_scores[:, None])
            candidates = (
                row,
                self._data.ids[data_indices[column]],
                products[row, column],
            )
            is_other_id = candidates[1] != query_ids[row]
            merged = [
                np.append(old, new[is_other_id])
                for old, new in zip((query_rows, ids, scores), candidates)
            ]
            order = np.lexsort((~merged[1], merged[2], merged[0]))[::-1]
            ranks = positions_in_runs(merged[0][order])
            query_rows, ids, scores = (column[order[ranks < k]] for column in merged)
            kth = order[ranks == k - 1]
            min_scores[merged[0][kth]] = np.maximum(
                min_scores[merged[0][kth]], merged[2][kth]
            )
        return query_ids[query_rows], ids, scores


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise row inner products. Integer results are exact and saturate at int64 limits."""
    left_floats, right_floats = (
        side.astype(np.float64, copy=False) for side in (left, right)
    )
    approx = left_floats @ right_floats.T
    if left.dtype.kind == "f":
        return approx
    if squared_norms(left_floats).max() * squared_norms(right_floats).max() < 2.0**104:
        return approx.astype(np.int64)
    exact, limits = left @ right.T, np.iinfo(np.int64)
    exact[approx - exact > 2.0**63] = limits.max
    exact[exact - approx > 2.0**63] = limits.min
    return exact
