"""Metrics for the dashboard panels, built from the available results."""

from pyspark.sql import DataFrame

from orderlens.functions.expressions import union_with_label
from orderlens.functions.labels import SENTIMENTS
from orderlens.operators import funnel, sentiment, topics
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import materialize


def build_feed(results: ResultFolder) -> DataFrame:
    """Return one row per ``panel`` and ``position``, with a ``label`` and a ``value``.

    A panel whose result has not been written yet gets a single row labelled ``missing``.
    """
    read = results.read_optional
    scored_reviews = read("reviews_with_sentiment")
    # Materialize the counts so the only large result is read once for both of its panels.
    labels = (
        None
        if scored_reviews is None
        else materialize(sentiment.count_by_sentiment(scored_reviews))
    )
    panels = {
        "funnel": (_build_funnel_panel, read("funnel_stage_counts")),
        "delivery": (_build_delivery_panel, read("delivery_days_by_review_score")),
        "sentiment": (_build_sentiment_panel, labels),
        "agreement": (_build_agreement_panel, labels),
        "topics": (_build_topics_panel, read("negative_review_topics")),
        "segments": (_build_segment_panel, read("segment_profiles")),
        "segment_sentiment": (_build_segment_panel, read("segment_sentiment_crosstab")),
    }
    placeholder = results.spark.sql(
        "SELECT 1 AS position, 'missing' AS label, double(NULL) AS value"
    )
    return union_with_label(
        {
            name: placeholder if df is None else build(df)
            for name, (build, df) in panels.items()
        },
        "panel",
    )


def _to_panel_rows(
    df: DataFrame, order_by: str, label_sql: str, value_sql: str
) -> DataFrame:
    return df.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS position",
        f"string({label_sql}) AS label",
        f"double({value_sql}) AS value",
    )


def _build_funnel_panel(counts: DataFrame) -> DataFrame:
    return _to_panel_rows(
        funnel.unpivot_stage_counts(counts), "stage_no", "stage", "n_orders"
    )


def _build_delivery_panel(days: DataFrame) -> DataFrame:
    return _to_panel_rows(days, "review_score", "review_score", "delivery_days")


def _build_sentiment_panel(labels: DataFrame) -> DataFrame:
    return _to_panel_rows(labels, "model_sentiment", "model_sentiment", "share")


def _build_agreement_panel(labels: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{label}' THEN rated_{label}" for label in SENTIMENTS
    )
    agreement_sql = f"sum(CASE model_sentiment {when_clauses} END) / sum(n)"
    return labels.selectExpr(
        "1 AS position", "'agreement' AS label", f"{agreement_sql} AS value"
    )


def _build_topics_panel(described: DataFrame) -> DataFrame:
    return _to_panel_rows(topics.top_topics(described), "topic", "name", "count")


def _build_segment_panel(table: DataFrame) -> DataFrame:
    """Unpivot a table to one row per segment and metric, labelled like ``segment 2 monetary``."""
    metric_structs = ", ".join(
        f"named_struct('figure', '{name}', 'amount', double({name}))"
        for name in table.columns[1:]
    )
    unpivoted = table.selectExpr(
        "segment", f"posexplode(array({metric_structs})) AS (place, cell)"
    )
    label_sql = "concat_ws(' ', 'segment', segment, cell.figure)"
    return _to_panel_rows(unpivoted, "segment, place", label_sql, "cell.amount")
