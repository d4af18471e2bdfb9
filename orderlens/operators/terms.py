"""Extraction of the terms and phrases that distinguish groups of reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs, with_column_evaluated_once
from orderlens.functions.text import tokens, word_bigrams
from orderlens.schemas import COMMENT_COL


def top_terms(reviews: DataFrame, group_col: str, top_n: int = 10) -> DataFrame:
    """Return the top terms of each group, ranked by class-based TF-IDF (Grootendorst, 2022).

    A term's weight is n * ln(1 + A / f), where n is its frequency in the group, f is its frequency
    across all groups and A is the mean token count per group. Each task keeps only its top terms
    before the ranking shuffle, so no single task receives a group's entire vocabulary.
    """
    # explode_outer emits a null term for a review with no tokens, so its group counts towards A.
    term_counts = (
        reviews.select(group_col, F.explode_outer(tokens(COMMENT_COL)).alias("term"))
        .groupBy(group_col, "term")
        .agg(*aliased_exprs(n="count(term)"))
    )
    mean_tokens = (
        term_counts.groupBy(group_col)
        .agg(*aliased_exprs(n="sum(n)"))
        .agg(F.avg("n"))
        .scalar()
    )
    return (
        term_counts.filter("n > 0")
        .withColumn("f", F.expr("sum(n) OVER (PARTITION BY term)"))
        .withColumn("mean_tokens", mean_tokens)
        .withColumn("weight", F.expr("n * ln(1 + mean_tokens / f)"))
        .selectExpr(
            group_col,
            f"row_number() OVER (PARTITION BY {group_col} ORDER BY weight DESC, term) AS rank",
            "term",
            "n",
            "weight",
        )
        .filter(f"rank <= {top_n}")
    )


def complaint_phrases(scored_reviews: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank bigrams by their document frequency in negative reviews minus that in other reviews."""
    return (
        with_column_evaluated_once(scored_reviews, "words", tokens(COMMENT_COL))
        .select(
            "model_sentiment",
            F.explode(F.array_distinct(word_bigrams("words"))).alias("phrase"),
        )
        .groupBy("phrase")
        .agg(
            *aliased_exprs(
                n_negative="count_if(model_sentiment = 'negative')",
                n_other="count_if(model_sentiment != 'negative')",
            )
        )
        .selectExpr("*", "n_negative - n_other AS excess")
        .filter("excess > 0")
        .orderBy(F.desc("excess"), "phrase")
        .limit(top_n)
        .selectExpr("row_number() OVER (ORDER BY excess DESC, phrase) AS rank", "*")
    )
