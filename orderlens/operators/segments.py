"""Behavioural segmentation: k-means on the scaled RFM features of buyers."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.labels import SENTIMENTS
from orderlens.functions.numbers import round_half_even
from orderlens.functions.vectors import TIE_MARGIN
from orderlens.operators import clustering
from orderlens.operators.joins import skew_aware_join
from orderlens.operators.rfm import FEATURES, SCALED_FEATURES, Scaling
from orderlens.schemas import create_summary_df
from orderlens.sources.scratch import materialize
from orderlens.sources.versions import VersionedFolder

N_SEGMENTS = 4
N_STARTS = 10
SEED = 42

# Recent, lapsed, returning and loyal buyers, as (recency_days, frequency, monetary).
REFERENCE_CENTROIDS = ((60, 1, 150), (400, 1, 150), (200, 2, 400), (200, 5, 1000))

_GRID_BINS = 64
_GRID_REFINEMENT_FACTOR = 8
_MAX_GRID_REFINEMENTS = 8
_MAX_MODEL_BYTES = 1 << 20

_SWEEP_COLUMNS = {
    "k": "int",
    "n_customers": "bigint",
    "total_cost": "double",
    "cost": "double",
    "explained": "double",
    "sizes": "array<bigint>",
    "centres": "array<array<double>>",
}


@dataclass(frozen=True)
class SegmentModel:
    """A fitted feature scaler and the scaled centroids, ordered by segment ID."""

    scaling: Scaling
    centres: Sequence[Sequence[float]]

    def assign(self, buyers: DataFrame, output_col: str = "segment") -> DataFrame:
        """Add the index of each buyer's nearest centroid, or null if the model has no centroids."""
        distances_sql = ", ".join(
            " + ".join(
                [
                    f"({feature} - {coord!r}d) * ({feature} - {coord!r}d)"
                    for feature, coord in zip(SCALED_FEATURES, centroid)
                ]
                + [f"{segment_id * TIE_MARGIN!r}d"]
            )
            for segment_id, centroid in enumerate(self.centres)
        )
        nearest_index = (
            "array_position(distances, array_min(distances)) - 1"
            if distances_sql
            else "NULL"
        )
        return (
            self.scaling.transform(buyers)
            .withColumn("distances", F.expr(f"array({distances_sql})"))
            .selectExpr(*buyers.columns, f"int({nearest_index}) AS {output_col}")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version under ``path``."""
        folder = VersionedFolder(spark, path)
        with folder.add("segments.json") as version:
            folder.files.create(version.path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        folder = VersionedFolder(spark, path)
        version = folder.latest()
        if version is None:
            raise FileNotFoundError(f"There is no segment model in {path}.")
        model_data = json.loads(folder.files.read(version.path, _MAX_MODEL_BYTES))
        return cls(Scaling(**model_data["scaling"]), model_data["centres"])


def fit(
    buyers: DataFrame, k: int = N_SEGMENTS, n_starts: int = N_STARTS, seed: int = SEED
) -> SegmentModel:
    """Fit ``k`` segments, numbered by ascending mean recency, then spend, then frequency.

    ``buyers`` is scanned several times, so materialise it first.
    """
    scaling = Scaling.fit(buyers)
    best_fit = _fit_best_models(buyers, scaling, [k], n_starts, seed).get(k)
    if best_fit is None:
        return SegmentModel(scaling, [])
    recency, frequency, monetary = best_fit.means.round(9).T
    return SegmentModel(
        scaling, best_fit.centres[np.lexsort((frequency, monetary, recency))].tolist()
    )


def segment(
    buyers: DataFrame, k: int = N_SEGMENTS, n_starts: int = N_STARTS, seed: int = SEED
) -> DataFrame:
    """Fit a segment model and add each buyer's ``segment``."""
    buyers = materialize(buyers)
    return fit(buyers, k, n_starts, seed).assign(buyers)


def refit_segments(
    buyers: DataFrame,
    centroids: Sequence[Sequence[float]] = REFERENCE_CENTROIDS,
    max_iterations: int = 20,
) -> DataFrame:
    """Add ``segment`` using k-means initialised from unscaled ``centroids``, keeping their order."""
    buyers = materialize(buyers)
    scaling = Scaling.fit(buyers)
    initial_centroids = scaling.scale(centroids)
    # The assign() call below counts as the last iteration.
    fits = clustering.run_lloyd(
        _points(buyers, scaling), [initial_centroids], max_iterations - 1, tolerance=0
    )
    return SegmentModel(
        scaling, (fits[0].means if fits else initial_centroids).tolist()
    ).assign(buyers)


def sweep_segment_counts(
    buyers: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    n_starts: int = N_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Compare k-means fit quality across ``k_values``. All fits share the same data scans."""
    buyers = materialize(buyers.select(*FEATURES))
    scaling = Scaling.fit(buyers)
    rows = []
    for k, best_fit in _fit_best_models(
        buyers, scaling, k_values, n_starts, seed
    ).items():
        if len(best_fit.sizes) == k:
            size_order = np.argsort(-best_fit.sizes, kind="stable")
            cluster_sizes = best_fit.sizes[size_order].astype(int).tolist()
            # Each non-constant feature was scaled to unit variance.
            total_cost = float(sum(cluster_sizes) * scaling.varying.sum())
            explained_ratio = 1 - best_fit.cost / total_cost if total_cost else None
            rows.append(
                (
                    k,
                    sum(cluster_sizes),
                    total_cost,
                    best_fit.cost,
                    explained_ratio,
                    cluster_sizes,
                    best_fit.means[size_order].tolist(),
                )
            )
    return create_summary_df(buyers.sparkSession, rows, _SWEEP_COLUMNS)


def sizes(segmented: DataFrame) -> DataFrame:
    """Count the buyers in each segment."""
    return segmented.groupBy("segment").agg(*aliased_exprs(customer_count="count(*)"))


def mean_features(segmented: DataFrame) -> DataFrame:
    """Compute the buyer count and unscaled feature means for each segment."""
    mean_exprs = {name: f"avg({name})" for name in FEATURES}
    return segmented.groupBy("segment").agg(
        *aliased_exprs(customer_count="count(*)", **mean_exprs)
    )


def profile_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's feature means, rounded to one decimal, and its buyer count."""
    rounded_means = (round_half_even(F.col(name), 1).alias(name) for name in FEATURES)
    return mean_features(segmented).select("segment", *rounded_means, "customer_count")


def with_segment(
    df: DataFrame, segmented: DataFrame, buyer_key: str = "customer_id"
) -> DataFrame:
    """Add the ``segment`` of each row's buyer, or null if the buyer has no dated order."""
    return skew_aware_join(
        df, segmented.select(buyer_key, "segment"), buyer_key
    ).selectExpr(*df.columns, "segment")


def sentiment_crosstab(
    scored: DataFrame, segmented: DataFrame, buyer_key: str = "customer_id"
) -> DataFrame:
    """Compute the share of each segment's reviews by text sentiment, rounded to three decimals."""
    count_exprs = {
        label: f"count_if(model_sentiment = '{label}')" for label in SENTIMENTS
    }
    share_exprs = (
        round_half_even(F.expr(f"sum({label}) / sum(n_reviews)"), 3).alias(label)
        for label in SENTIMENTS
    )
    return (
        scored.groupBy(buyer_key)
        .agg(*aliased_exprs(n_reviews="count(*)", **count_exprs))
        .join(segmented, buyer_key)
        .groupBy("segment")
        .agg(*aliased_exprs(n_reviews="sum(n_reviews)"), *share_exprs)
    )


def _points(buyers: DataFrame, scaling: Scaling) -> DataFrame:
    return scaling.transform(buyers).select(F.array(*SCALED_FEATURES).alias("point"))


def _fit_best_models(
    buyers: DataFrame,
    scaling: Scaling,
    k_values: Sequence[int],
    n_starts: int,
    seed: int,
) -> dict[int, clustering.Clusters]:
    points = _points(buyers, scaling)
    summary = _summarize_on_grid(points, scaling)
    if not summary.sizes.any():
        return {}
    return clustering.fit_best_kmeans(points, summary, k_values, n_starts, seed)


def _summarize_on_grid(points: DataFrame, scaling: Scaling) -> clustering.CellSummary:
    """Aggregate the points into at most 65 ** 3 grid cells, with wider bins in the long tails.

    If an outlier compresses all other buyers into a few cells, the grid is refined. Refinement
    splits fewer than 64 cells into 8 ** 3 each, so the bound still holds.
    """
    lows, highs = np.arcsinh(scaling.scale([scaling.lows, scaling.highs])).tolist()
    for refinement_level in range(_MAX_GRID_REFINEMENTS):
        n_bins = _GRID_BINS * _GRID_REFINEMENT_FACTOR**refinement_level
        bin_exprs = [
            f"bigint(0.5d + (asinh(point[{i}]) - {low!r}d) / {high - low or 1.0!r}d * {n_bins})"
            for i, (low, high) in enumerate(zip(lows, highs))
        ]
        summary = clustering.summarise(points, len(FEATURES), bin_exprs)
        if summary.detailed:
            break
    return summary
