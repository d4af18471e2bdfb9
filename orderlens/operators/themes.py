"""Keyword-based tagging of negative reviews with predefined complaint themes."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    aliased_exprs,
    quoted,
    to_sql_literals,
    with_column_evaluated_once,
)
from orderlens.functions.labels import exit_stage
from orderlens.functions.numbers import total_amount
from orderlens.functions.text import tokens
from orderlens.functions.times import month_start
from orderlens.schemas import COMMENT_COL, PURCHASED

# Lowercase Portuguese keywords for each theme.
THEME_KEYWORDS = {
    "delivery": ("entrega", "prazo", "atraso", "atrasou", "demorou", "rastreio"),
    "quality": (
        "defeito",
        "quebrado",
        "quebrou",
        "material",
        "acabamento",
        "qualidade",
    ),
    "wrong_item": ("errado", "trocado", "diferente", "modelo", "tamanho"),
    "missing_parts": ("faltou", "faltando", "incompleto"),
    "service": ("atendimento", "vendedor", "loja", "resposta"),
    "billing": ("estorno", "reembolso", "fatura", "cartão"),
    "packaging": ("caixa", "embalagem"),
}
OTHER_THEME = "other"


def with_themes(
    scored_reviews: DataFrame, keywords: Mapping[str, Sequence[str]] = THEME_KEYWORDS
) -> DataFrame:
    """Add ``themes``, an array of (theme, n_hits) structs that is empty for non-negative reviews.

    A negative review that matches no keyword is assigned the theme ``other``.
    """
    complaint = F.expr(f"if(model_sentiment = 'negative', {COMMENT_COL}, NULL)")
    hits = F.expr(
        f"filter(words, word -> word IN ({to_sql_literals(chain(*keywords.values()))}))"
    )
    hit_counts_sql = ", ".join(
        f"named_struct('theme', {quoted(theme)},"
        f" 'n_hits', size(filter(hits, word -> word IN ({to_sql_literals(theme_keywords)}))))"
        for theme, theme_keywords in keywords.items()
    )
    themes = F.expr(
        "CASE WHEN hits IS NULL THEN array()"
        f" WHEN size(hits) = 0 THEN array(named_struct('theme', '{OTHER_THEME}', 'n_hits', 0))"
        f" ELSE filter(array({hit_counts_sql}), each -> each.n_hits > 0) END"
    )
    matched = with_column_evaluated_once(
        scored_reviews.withColumn("words", tokens(complaint)), "hits", hits
    )
    return matched.withColumn("themes", themes).drop("words", "hits")


def with_review_themes(orders: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Add the ``themes`` of each order's scored review. Only negative reviews are joined."""
    complaints = with_themes(scored_reviews.filter("model_sentiment = 'negative'"))
    joined = orders.join(complaints.select("order_id", "themes"), "order_id", "left")
    return joined.withColumn("themes", F.coalesce("themes", F.array()))


def explode_themes(df: DataFrame) -> DataFrame:
    """Return one row per review and theme, with ``theme`` and ``n_hits`` columns."""
    return df.selectExpr("*", "inline(themes)").drop("themes")


def explode_themes_with_total(df: DataFrame) -> DataFrame:
    """Return each row once per ``theme`` and once with a null theme.

    Grouping the result by theme computes per-theme metrics and totals in a single pass.
    """
    return df.selectExpr(
        "*", "explode(array_prepend(themes.theme, string(NULL))) AS theme"
    )


def monthly_trend(themed_reviews: DataFrame) -> DataFrame:
    """Compute each observed theme's share of written reviews for every purchase month."""
    monthly_counts = (
        explode_themes_with_total(themed_reviews)
        .groupBy(month_start(PURCHASED).alias("order_month"), "theme")
        .agg(*aliased_exprs(n="count(*)"))
        .groupBy("order_month")
        .agg(
            *aliased_exprs(
                written_reviews="max(n) FILTER (WHERE theme IS NULL)",
                counts="map_from_entries(collect_list(if(theme IS NULL, NULL, (theme, n))))",
            )
        )
    )
    shares = (
        monthly_counts.selectExpr("*", "collect_set(map_keys(counts)) OVER () AS seen")
        .filter("order_month IS NOT NULL")
        .selectExpr("*", "explode(array_distinct(flatten(seen))) AS theme")
        .selectExpr(
            "order_month",
            "theme",
            "written_reviews",
            "coalesce(counts[theme], 0) AS n_complaints",
            "n_complaints / written_reviews AS share",
        )
    )
    window = "OVER (PARTITION BY theme ORDER BY order_month)"
    is_consecutive = f"lag(order_month) {window} = add_months(order_month, -1)"
    return shares.selectExpr(
        "*", f"if({is_consecutive}, lag(share) {window}, NULL) AS previous_share"
    )


def theme_shares_by_group(themed_orders: DataFrame, group_col: str) -> DataFrame:
    """Compute each theme's share of complaints and total payment value per group of orders.

    ``n_orders`` and ``n_negative`` are group totals. A review can have several themes, so a
    group's shares can sum to more than 1.
    """
    counts = (
        explode_themes_with_total(themed_orders)
        .groupBy(group_col, "theme")
        .agg(
            *aliased_exprs(n="count(*)", negative="count_if(size(themes) > 0)"),
            total_amount("payment_value").alias("payment_value"),
        )
    )
    # The total row has the largest counts in its group, so a windowed max gives the group totals.
    window = f"OVER (PARTITION BY {group_col})"
    return counts.selectExpr(
        group_col,
        "theme",
        f"max(n) {window} AS n_orders",
        f"max(negative) {window} AS n_negative",
        "n AS n_complaints",
        f"try_divide(n, max(negative) {window}) AS share",
        "payment_value",
    ).filter("theme IS NOT NULL")


def theme_shares_by_funnel_exit(themed_orders: DataFrame) -> DataFrame:
    """Compute complaint theme shares by the stage at which orders exited the funnel."""
    shares = theme_shares_by_group(
        themed_orders.withColumn("exit_stage", exit_stage()), "exit_stage"
    )
    return shares.withColumnsRenamed(
        {"n_orders": "stage_orders", "n_negative": "stage_negative"}
    )
