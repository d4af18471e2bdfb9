"""Monetary totals, rounding and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_amount(col_name: str) -> Column:
    """Sum a column, treating null and NaN as 0 so the total is never null."""
    return F.expr(f"coalesce(sum(nanvl(`{col_name}`, NULL)), 0)")


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even like NumPy: scale, round to the nearest integer, then scale back.

    Spark's ``bround`` uses the decimal representation instead, so it rounds 0.5015 to 0.502
    whereas this returns 0.501.
    """
    scale = 10**digits
    return F.rint(value * scale) / scale


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage such as ``71.0%``, preserving nulls."""
    return F.when(
        ratio.isNotNull(), F.format_string("%.1f%%", F.rint(ratio * 1000) / 10)
    )


def format_count_with_change(count: Column | str, change_pct: Column) -> Column:
    """Format a count and its change like ``12,345 (-4.5%)``, or the count alone without one."""
    # Adding zero normalizes -0.0 to 0.0, so a zero change prints as +0.0.
    with_change = F.format_string("%,d (%+.1f%%)", count, change_pct + 0.0)
    return F.nvl2(change_pct, with_change, F.format_string("%,d", count))
