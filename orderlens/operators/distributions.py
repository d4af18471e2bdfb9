"""Exact ranks and quantiles from frequency tables, and gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs

_BAND_WIDTH = 65_536


def running_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``up_to``, the cumulative sum of ``n`` in value order, and the group's ``total``.

    ``counts`` has one row per group and value. Each group is processed by a single task, so
    ``value_col`` must have low cardinality, such as a number of days.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    return counts.select(
        "*",
        *aliased_exprs(
            up_to=f"sum(n) OVER ({partition_clause} ORDER BY {value_col})",
            total=f"sum(n) OVER ({partition_clause})",
        ),
    )


def banded_running_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``running_counts`` for high-cardinality integers, such as amounts in cents.

    Values are ranked within fixed-width bands, so only the band totals go through a single task.
    """
    band_keys = [*group_cols, "band"]
    banded = counts.withColumn("band", F.expr(f"{value_col} DIV {_BAND_WIDTH}"))
    band_totals = running_counts(
        banded.groupBy(*band_keys).agg(*aliased_exprs(n="sum(n)")), group_cols, "band"
    )
    offsets = band_totals.selectExpr(
        *(f"{key} AS of_{key}" for key in band_keys), "up_to - n AS below", "total"
    )
    band_cumsum_sql = (
        f"sum(n) OVER (PARTITION BY {', '.join(band_keys)} ORDER BY {value_col})"
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> of_{key}" for key in band_keys))
    return banded.join(offsets, join_condition).selectExpr(
        *counts.columns, f"below + {band_cumsum_sql} AS up_to", "total"
    )


def quantile(value_col: str, percentile: int) -> Column:
    """Return an aggregate expression for the nearest-rank ``percentile`` over running counts."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE n > 0 AND up_to * 100 >= total * {percentile})"
    )


def fill_missing_days(daily_df: DataFrame, days_before: int = 0) -> DataFrame:
    """Add null-filled rows for the missing dates of a DataFrame with one row per ``day``.

    The output starts ``days_before`` days before the earliest input date.
    """
    metric_cols = [name for name in daily_df.columns if name != "day"]
    return (
        daily_df.selectExpr(
            "*",
            f"if(lag(day) OVER (ORDER BY day) IS NULL, day - {days_before}, day) AS first_day",
            "coalesce(lead(day) OVER (ORDER BY day) - 1, day) AS last_day",
        )
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS each_day")
        .selectExpr(
            "each_day AS day",
            *(f"if(each_day = day, {name}, NULL) AS {name}" for name in metric_cols),
        )
    )
