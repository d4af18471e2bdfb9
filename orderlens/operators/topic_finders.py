"""Algorithms that cluster embeddings into topics without a preset number of topics.

Both start from a summary of micro-clusters (cells) around sampled points, and add a cell for each
group that the sample missed. A topic therefore needs only a minimum number of reviews, however
small its share of the total.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from orderlens.functions.vectors import squared_norms
from orderlens.operators import clustering, coverage

MIN_TOPIC_SIZE = 5
_MIN_RADIUS = 1e-3


@dataclass(frozen=True)
class TopicMap:
    """Cluster centres, the group label of each, and the maximum assignment distance (``reach``)."""

    centres: np.ndarray
    groups: np.ndarray
    reach: float


TopicFinder = Callable[[DataFrame, clustering.CellSummary, int], TopicMap]


@dataclass(frozen=True)
class KMeansTopicFinder:
    """One topic per k-means cluster. Points closer to the origin than to any centre are outliers.

    Initial centres come from agglomerative merging of the summary's cells, lowest cost first
    (Ward, 1963). Two clusters are not merged if their cosine similarity is below ``min_cosine``, if
    merging would lose more than ``max_loss`` of the total variance, or if it would put more than
    ``max_share`` of the points in one topic. This determines the number of topics, bounded by
    ``min_topics`` and ``max_topics`` to keep reports usable. Each group of outliers then gets its
    own centre, as long as ``max_topics`` allows.
    """

    min_topics: int = 3
    max_topics: int = 100
    min_cosine: float = 0.5
    max_loss: float = 0.01
    max_share: float = 0.6
    tolerance: float = 0.02

    def __call__(
        self,
        points: DataFrame,
        summary: clustering.CellSummary,
        min_size: int = MIN_TOPIC_SIZE,
    ) -> TopicMap:
        # Two points within this radius of a cell have cosine similarity of at least ``min_cosine``.
        radius = float(np.sqrt((1 - self.min_cosine) / 2))
        max_distance = 1.0
        if len(
            new_centres := coverage.find_uncovered_centres(
                points, summary.means, radius, min_size
            )
        ):
            summary = clustering.summarise_around(
                points, np.vstack([summary.means, new_centres])
            )
        merged = self._merged_cells(summary, min_size)
        centres = self._fitted(
            points,
            clustering.fit_kmeans_on_summary(summary, merged).without_empty().means,
        )
        while len(
            new_centres := coverage.find_uncovered_centres(
                points, centres, max_distance, min_size
            )
        ):
            initial_centres = np.vstack([centres, new_centres])
            if len(initial_centres) > self.max_topics:
                summary = clustering.summarise_around(points, initial_centres)
                capped_finder = replace(self, min_topics=self.max_topics)
                centres = self._fitted(
                    points, capped_finder._merged_cells(summary, min_size)
                )
                break
            centres = self._fitted(points, initial_centres)
        return TopicMap(centres, np.arange(len(centres)), max_distance)

    def _fitted(self, points: DataFrame, initial_centres: np.ndarray) -> np.ndarray:
        (result,) = clustering.run_lloyd(
            points, [initial_centres], tolerance=self.tolerance
        )
        return result.without_empty().means.round(9)

    def _merged_cells(
        self, summary: clustering.CellSummary, min_size: int
    ) -> np.ndarray:
        means = summary.means.copy()
        sizes = summary.sizes.astype(float)
        sq_norms = squared_norms(means)
        n_points = sizes.sum()
        variance = n_points * (1 - squared_norms(sizes @ means / n_points))
        # The penalty exceeds any possible merge loss, so penalised merges come after all others.
        penalty = 4 * n_points
        # Track only the lowest-cost merge per cell, so memory is linear rather than quadratic.
        neighbours = np.zeros(len(sizes), int)
        min_costs = np.zeros(len(sizes))

        def update_best_merge(cell: int) -> None:
            merged_sizes = sizes + sizes[cell]
            dots = means @ means[cell]
            loss = (
                sizes
                * sizes[cell]
                / merged_sizes
                * (sq_norms + sq_norms[cell] - 2 * dots).clip(0)
            )
            is_distinct = dots < self.min_cosine * np.sqrt(sq_norms * sq_norms[cell])
            is_distinct |= (loss > self.max_loss * variance) | (
                merged_sizes > self.max_share * n_points
            )
            is_distinct &= np.minimum(sizes, sizes[cell]) >= min_size
            costs = loss + penalty * is_distinct
            costs[sizes == 0] = costs[cell] = np.inf
            neighbours[cell], min_costs[cell] = costs.argmin(), costs.min()

        for cell in range(len(sizes)):
            update_best_merge(cell)
        for n_clusters in range(len(sizes), self.min_topics, -1):
            if n_clusters <= self.max_topics and min_costs.min() >= penalty:
                break
            target, source = sorted(
                (min_costs.argmin(), neighbours[min_costs.argmin()])
            )
            means[target] = np.average(
                means[[target, source]], axis=0, weights=sizes[[target, source]]
            )
            sizes[target], sizes[source] = sizes[target] + sizes[source], 0
            sq_norms[target], min_costs[source] = squared_norms(means[target]), np.inf
            for cell in {
                target,
                *np.flatnonzero(np.isin(neighbours, (target, source)) & (sizes > 0)),
            }:
                update_best_merge(cell)
        return means[sizes > 0]


@dataclass(frozen=True)
class DensityTopicFinder:
    """One topic per density peak, so the data determines the number and shape of the topics.

    Each cell, sampled or added, is linked to the nearest denser cell within ``link`` (quick shift:
    Vedaldi and Soatto, 2008). Points farther than ``reach`` from every cell are outliers. Both are
    multiples of the median radius that contains a ``neighbourhood`` fraction of all points, so they
    adapt to any encoder and any number of reviews.
    """

    neighbourhood: float = 0.02
    link: float = 1.2
    reach: float = 1.2

    def __call__(
        self,
        points: DataFrame,
        summary: clustering.CellSummary,
        min_size: int = MIN_TOPIC_SIZE,
    ) -> TopicMap:
        centres = summary.means
        radius = self._radius(summary)
        max_distance = self.reach * radius
        while len(
            new_centres := coverage.find_uncovered_centres(
                points, centres, max_distance, min_size
            )
        ):
            centres = coverage.append_cells(points, centres, new_centres, max_distance)
        centres = centres[
            np.argsort(
                -coverage.estimate_densities(points, centres, radius), kind="stable"
            )
        ]
        parents = coverage.find_nearest_earlier_centres(
            points.sparkSession, centres, self.link * radius
        )
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        return TopicMap(centres, parents, max_distance)

    def _radius(self, summary: clustering.CellSummary) -> float:
        """Estimate the median neighbourhood radius.

        If duplicate points alone fill the neighbourhood, weight cells equally instead of by size.
        """
        for weights in (summary.sizes, np.ones(len(summary.sizes))):
            distances = (
                np.sqrt(squared_norms(summary.means - mean)) for mean in summary.means
            )
            radii = np.array(
                [
                    _weighted_quantile(row, weights, self.neighbourhood)
                    for row in distances
                ]
            )
            if (radius := _weighted_quantile(radii, weights, 0.5)) > _MIN_RADIUS:
                return radius
        return _MIN_RADIUS


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=weights, method="inverted_cdf"))
