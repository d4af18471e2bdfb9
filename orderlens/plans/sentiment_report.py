"""Sentiment job: score written reviews, compare with their ratings and find complaint topics."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from orderlens.operators import sentiment, topics
from orderlens.operators.embeddings import Encoder
from orderlens.operators.scorers import Scorer
from orderlens.operators.topic_finders import KMeansTopicFinder, TopicFinder
from orderlens.session import run_concurrently
from orderlens.sources.results import ResultFolder
from orderlens.sources.scratch import materialize
from orderlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REVIEWS, TOPICS = OUTPUTS = ("reviews_with_sentiment", "negative_review_topics")


@dataclass(frozen=True)
class SentimentReport:
    """The job's summary metrics and the topic assigned to each negative review."""

    n_reviews: int
    agreement: float | None
    review_topics: DataFrame


def run(
    warehouse: Warehouse,
    results: ResultFolder,
    scorer: Scorer,
    topic_finder: TopicFinder = KMeansTopicFinder(),
    encoder: Encoder | None = None,
) -> SentimentReport:
    """Write the scored reviews and, given enough negative ones, the table of complaint topics.

    Scoring can dominate the runtime, so the scores are materialized once for all outputs.
    """
    scored = materialize(
        sentiment.score_reviews(warehouse.table("fact_orders"), scorer)
    )

    def write_topics() -> DataFrame:
        assignments = topics.assign_topics(
            sentiment.negative_reviews(scored), topic_finder, encoder
        )
        if assignments.isEmpty():
            logger.info("There are too few negative reviews to learn topics from.")
            results.withdraw(TOPICS)
        else:
            results.write(TOPICS, topics.describe_topics(assignments))
        return assignments.select("order_id", "topic")

    review_topics, agreement, _ = run_concurrently(
        results.spark,
        [
            write_topics,
            sentiment.agreement(scored).first,
            partial(results.write, REVIEWS, scored),
        ],
    )
    logger.info(
        "Scored %d reviews; %s match their rating.",
        agreement.n_reviews,
        agreement.label,
    )
    return SentimentReport(agreement.n_reviews, agreement.agreement, review_topics)
