"""Column expressions for labelling reviews and orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import APPROVED, DELIVERED, ESTIMATED_DELIVERY_COL, SHIPPED

SENTIMENTS = ("negative", "neutral", "positive")


def sentiment_from_stars(stars_col: str) -> Column:
    """Map a star rating to sentiment: 4+ positive, 3 neutral, any other value or null negative."""
    return F.expr(
        f"CASE WHEN `{stars_col}` >= 4 THEN 'positive' WHEN `{stars_col}` = 3 THEN 'neutral'"
        " ELSE 'negative' END"
    )


def star_label(stars_col: str) -> Column:
    """Format a star rating as a scorer label: ``1 star``, ``2 stars`` and so on."""
    return F.expr(f"concat(`{stars_col}`, if(`{stars_col}` = 1, ' star', ' stars'))")


def parse_star_label(label_col: str) -> Column:
    """Parse the star rating from a scorer label."""
    return F.expr(f"int(left(`{label_col}`, 1))")


def exit_stage() -> Column:
    """Return the last funnel stage an order reached, even if it skipped earlier stages."""
    return F.expr(
        f"CASE WHEN {DELIVERED} IS NOT NULL THEN 'delivered'"
        f" WHEN {SHIPPED} IS NOT NULL THEN 'shipped'"
        f" WHEN {APPROVED} IS NOT NULL THEN 'approved' ELSE 'purchased' END"
    )


def delivery_outcome() -> Column:
    """Label an order ``late`` or ``on_time`` by date, or ``unknown`` if either date is null."""
    return F.expr(
        f"CASE WHEN {DELIVERED} IS NULL OR {ESTIMATED_DELIVERY_COL} IS NULL THEN 'unknown'"
        f" WHEN date({DELIVERED}) > date({ESTIMATED_DELIVERY_COL}) THEN 'late' ELSE 'on_time' END"
    )
