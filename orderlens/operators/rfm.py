"""Recency, frequency and monetary value (RFM) of buyers: features, scaling and quintile scores."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.numbers import total_amount
from orderlens.functions.times import elapsed_days
from orderlens.operators.distributions import banded_running_counts, quantile
from orderlens.operators.star_schema import dated_orders, get_snapshot_time
from orderlens.schemas import PURCHASED
from orderlens.sources.scratch import materialize

FEATURES = ("recency_days", "frequency", "monetary")
SCALED_FEATURES = ("recency_z", "frequency_z", "monetary_z")


def aggregate_purchases(purchases: DataFrame, buyer_key: str) -> DataFrame:
    """Aggregate dated orders into each buyer's last purchase time, order count and total spend."""
    return purchases.groupBy(buyer_key).agg(
        *aliased_exprs(last_purchase_at=f"max({PURCHASED})", frequency="count(*)"),
        total_amount("payment_value").alias("monetary"),
    )


def features(orders: DataFrame, buyer_key: str = "customer_id") -> DataFrame:
    """Compute each buyer's recency in whole days, order count and total spend.

    Only dated orders count. Recency is relative to the latest purchase in the data, not to today.
    """
    recency = elapsed_days("last_purchase_at", get_snapshot_time(orders).scalar())
    totals = aggregate_purchases(
        dated_orders(orders).filter(f"{buyer_key} IS NOT NULL"), buyer_key
    )
    return totals.select(
        buyer_key, recency.alias("recency_days"), "frequency", "monetary"
    )


@dataclass(frozen=True)
class Scaling:
    """Z-score scaler holding each feature's range, mean and population standard deviation.

    A constant feature scales to 0.
    """

    lows: Sequence[float]
    highs: Sequence[float]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, buyers: DataFrame) -> "Scaling":
        stat_exprs = (
            f"array({', '.join(f'coalesce({agg_func}({name}), 0d)' for name in FEATURES)})"
            for agg_func in ("min", "max", "avg", "stddev_pop")
        )
        return cls(*buyers.selectExpr(*stat_exprs).first())

    @property
    def varying(self) -> np.ndarray:
        return np.less(self.lows, self.highs) & np.greater(self.deviations, 0)

    def scale(self, points: Sequence) -> np.ndarray:
        """Scale a small set of (recency, frequency, monetary) points on the driver."""
        centred = np.subtract(points, self.means, dtype=float)
        return np.divide(
            centred, self.deviations, out=np.zeros_like(centred), where=self.varying
        )

    def transform(self, buyers: DataFrame) -> DataFrame:
        """Add the ``SCALED_FEATURES`` columns."""
        scaled_exprs = (
            f"({name} - {mean!r}d) / {stddev!r}d" if has_variance else "0d"
            for name, mean, stddev, has_variance in zip(
                FEATURES, self.means, self.deviations, self.varying
            )
        )
        return buyers.select(
            "*", *aliased_exprs(**dict(zip(SCALED_FEATURES, scaled_exprs)))
        )


def standardize(buyers: DataFrame) -> DataFrame:
    """Replace the features with their z-scores (mean 0, variance 1)."""
    buyers = materialize(buyers)
    return Scaling.fit(buyers).transform(buyers).drop(*FEATURES)


def quintile_scores(buyers: DataFrame, buyer_key: str) -> DataFrame:
    """Score each feature from 1 to 5 by the exact share of buyers who rank strictly lower.

    To avoid sorting all buyers, the four quintile thresholds of each feature are derived from
    value counts, and every buyer is compared against them.
    """
    # Negate recency so that higher is better for every feature; compare spend in whole cents.
    rfm_values = materialize(
        buyers.selectExpr(
            buyer_key,
            "-recency_days AS r",
            "frequency AS f",
            "bigint(round(monetary * 100)) AS m",
        )
    )
    value_counts = (
        rfm_values.unpivot([], list("rfm"), "feature", "merit")
        .groupBy("feature", "merit")
        .agg(*aliased_exprs(n="count(*)"))
    )
    thresholds = dict(
        banded_running_counts(value_counts, ["feature"], "merit")
        .groupBy("feature")
        .agg(F.array(*(quantile("merit", percent) for percent in (20, 40, 60, 80))))
        .collect()
    )
    score_exprs = {
        f"{name}_score": " + ".join(
            [
                "1",
                *(
                    f"int({name} > {threshold})"
                    for threshold in thresholds.get(name, ())
                ),
            ]
        )
        for name in "rfm"
    }
    return rfm_values.select(buyer_key, *aliased_exprs(**score_exprs)).withColumn(
        "rfm_code", F.concat_ws("", *score_exprs)
    )
