"""Topic modelling of complaints in negative reviews.

A review's topic depends only on its text. Identical comments therefore get the same topic, and a
topic's reviews are never shuffled to a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import aliased_exprs
from orderlens.functions.vectors import from_matrix, to_matrix
from orderlens.operators import clustering
from orderlens.operators.embeddings import Encoder, LatentEncoder, hashed_terms
from orderlens.operators.terms import top_terms
from orderlens.operators.topic_finders import (
    MIN_TOPIC_SIZE,
    KMeansTopicFinder,
    TopicFinder,
    TopicMap,
)
from orderlens.schemas import COMMENT_COL
from orderlens.sources.files import join
from orderlens.sources.scratch import materialize, materialize_to_parquet
from orderlens.sources.versions import VersionedFolder

OUTLIER = -1
# A topic model is fitted only if the review count exceeds this threshold.
INSUFFICIENT_REVIEWS_THRESHOLD = 50

_HAS_NONZERO_EMBEDDING = "exists(point, x -> x != 0)"


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model whose group labels are topic IDs. It stores no review text."""

    encoder: Encoder
    topics: TopicMap

    def assign(self, reviews: DataFrame) -> DataFrame:
        """Add each comment's ``topic``, or -1 for outliers, without updating the model."""
        clustered = _with_nearest_centroid(
            self.encoder(reviews, COMMENT_COL), self.topics
        )
        return _with_topic(clustered, self.topics).drop("distance")

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model, replacing any at ``location``. Pretrained encoders are not saved."""
        centres = self.topics.centres
        topic_ids = self.topics.groups
        max_distances = np.full(len(topic_ids), self.topics.reach)
        tables = {
            "topics": {
                "centre": from_matrix(centres),
                "topic": topic_ids,
                "reach": max_distances,
            }
        }
        if isinstance(self.encoder, LatentEncoder):
            vectors = from_matrix(self.encoder.vectors)
            tables["terms"] = {"term": self.encoder.terms, "vector": vectors}
        with VersionedFolder(spark, location).add() as version:
            for name, columns in tables.items():
                table = pa.table(columns)
                indexed = table.append_column("row", pa.array(np.arange(len(table))))
                spark.createDataFrame(indexed).coalesce(1).write.parquet(
                    join(version.path, name)
                )

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, encoder: Encoder | None = None
    ) -> "TopicModel":
        """Load a saved model. Pass ``encoder`` if the model was fitted with a pretrained one."""
        version = VersionedFolder(spark, location).latest()
        if version is None:
            raise FileNotFoundError(f"There is no topic model in {location}.")

        def read_columns(name: str) -> list[pa.Array]:
            table = (
                spark.read.parquet(join(version.path, name)).toArrow().sort_by("row")
            )
            return [column.combine_chunks() for column in table.drop_columns("row")]

        centres, topic_ids, max_distances = read_columns("topics")
        n_dims = len(centres[0])
        if encoder is None:
            terms, vectors = read_columns("terms")
            encoder = LatentEncoder(terms, to_matrix(vectors, n_dims))
        topics = TopicMap(
            to_matrix(centres, n_dims), topic_ids.to_numpy(), max_distances[0].as_py()
        )
        return cls(encoder, topics)


class TopicFitResult(NamedTuple):
    """A fitted model and its training reviews, with ``topic`` and ``distance`` columns."""

    model: TopicModel | None
    assigned: DataFrame


def fit_topics(
    reviews: DataFrame,
    find_topics: TopicFinder = KMeansTopicFinder(),
    encoder: Encoder | None = None,
    min_topic_size: int = MIN_TOPIC_SIZE,
    n_cells: int = 512,
) -> TopicFitResult:
    """Fit a topic model and add each review's topic and distance to the nearest centre.

    Topics are numbered from 0 in descending order of size. Reviews in undersized topics get -1. So
    do reviews far from every topic, unless most reviews would then be outliers. With 50 reviews or
    fewer, the result has no model and no rows. If no ``encoder`` is given, one is fitted on the
    reviews.

    The embeddings are first summarised into ``n_cells`` micro-clusters. This is only the initial
    count: another is added for each uncovered group of at least ``min_topic_size`` points.
    """
    texts = reviews.select("order_id", COMMENT_COL)
    texts = materialize_to_parquet(
        texts if encoder else texts.withColumn("terms", hashed_terms(COMMENT_COL))
    )
    comments = texts.select("order_id", COMMENT_COL)
    n_texts = texts.count()
    if n_texts <= INSUFFICIENT_REVIEWS_THRESHOLD:
        empty_df = comments.selectExpr("*", "0d AS distance", "0 AS topic").limit(0)
        return TopicFitResult(None, empty_df)

    if encoder:
        encoded = encoder(texts, COMMENT_COL)
    else:
        encoder = LatentEncoder.fit(texts, n_texts)
        encoded = encoder.from_terms(texts)
    encoded = materialize(encoded.select("order_id", "point"))
    points = encoded.filter(_HAS_NONZERO_EMBEDDING)
    summary = clustering.summarise_around_points(points, encoder.width, n_cells)
    if summary.sizes.any():
        raw_topics = find_topics(points, summary, min_topic_size)
    else:
        raw_topics = TopicMap(np.zeros((1, encoder.width)), np.zeros(1, int), 0.0)

    clustered = materialize(_with_nearest_centroid(encoded, raw_topics))
    by_centre = clustered.filter("understood").groupBy(
        "centre", *aliased_exprs(near=_within_radius_sql(raw_topics.reach))
    )
    counts = by_centre.agg(
        *aliased_exprs(size="count(*)", first_order="min(order_id)")
    ).collect()
    topics = _renumber_topics_by_size(raw_topics, counts, min_topic_size, n_texts)
    assigned = comments.join(_with_topic(clustered, topics), "order_id")
    return TopicFitResult(TopicModel(encoder, topics), assigned)


def assign_topics(
    reviews: DataFrame,
    find_topics: TopicFinder = KMeansTopicFinder(),
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run ``fit_topics`` and return only the reviews with their topic assignments."""
    return fit_topics(reviews, find_topics, encoder).assigned


def _with_nearest_centroid(encoded: DataFrame, topics: TopicMap) -> DataFrame:
    """Replace each ``point`` with its nearest ``centre`` and the ``distance`` to it."""
    output_columns = aliased_exprs(
        understood=_HAS_NONZERO_EMBEDDING,
        centre="place.cluster",
        distance="round(place.distance, 6)",
    )
    clustered = encoded.withColumn("place", clustering.nearest_centre(topics.centres))
    return clustered.select("*", *output_columns).drop("point", "place")


def _within_radius_sql(radius: float) -> str:
    return f"distance <= double('{radius}')"


def _with_topic(clustered: DataFrame, topics: TopicMap) -> DataFrame:
    lookup_sql = f"array({', '.join(map(str, topics.groups))})[centre]"
    topic_sql = f"if(understood AND {_within_radius_sql(topics.reach)}, {lookup_sql}, {OUTLIER})"
    return clustered.withColumn("topic", F.expr(topic_sql)).drop("understood", "centre")


def _renumber_topics_by_size(
    raw_topics: TopicMap, counts: Sequence[Row], min_size: int, n_texts: int
) -> TopicMap:
    """Map groups to topic IDs, given the review counts inside and outside each centre's radius."""
    for max_distance in (raw_topics.reach, math.inf):
        rows_by_group: dict[int, list[Row]] = {}
        for row in counts:
            if row.near or max_distance == math.inf:
                rows_by_group.setdefault(raw_topics.groups[row.centre], []).append(row)
        sizes = {
            group: sum(row.size for row in rows)
            for group, rows in rows_by_group.items()
        }
        valid_groups = [group for group, size in sizes.items() if size >= min_size]
        if 2 * sum(map(sizes.get, valid_groups)) >= n_texts:
            break
    valid_groups.sort(
        key=lambda group: (
            -sizes[group],
            min(row.first_order for row in rows_by_group[group]),
        )
    )
    topic_ids = [
        valid_groups.index(group) if group in valid_groups else OUTLIER
        for group in raw_topics.groups
    ]
    return TopicMap(raw_topics.centres, np.array(topic_ids), max_distance)


def describe_topics(
    assigned: DataFrame, n_terms: int = 10, n_examples: int = 3
) -> DataFrame:
    """Return each topic's size, name, top-weighted terms and most representative comments."""
    terms = top_terms(assigned, "topic", n_terms).selectExpr(
        "topic", "(rank, term) AS term"
    )
    comments = assigned.groupBy("topic", COMMENT_COL).agg(
        *aliased_exprs(distance="min(distance)")
    )
    rank_sql = (
        f"row_number() OVER (PARTITION BY topic ORDER BY distance, {COMMENT_COL})"
    )
    examples = (
        comments.withColumn("rank", F.expr(rank_sql))
        .filter(f"rank <= {n_examples}")
        .selectExpr("topic", f"(rank, {COMMENT_COL}) AS example")
    )
    return (
        assigned.groupBy("topic")
        .count()
        .unionByName(terms, allowMissingColumns=True)
        .unionByName(examples, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            *aliased_exprs(
                count="sum(count)",
                representation="sort_array(collect_list(term)).term",
                representative_docs=f"sort_array(collect_list(example)).{COMMENT_COL}",
            )
        )
        .selectExpr(
            "topic",
            "count",
            "concat_ws('_', string(topic), slice(representation, 1, 4)) AS name",
            "representation",
            "representative_docs",
        )
    )


def top_topics(topic_info: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the first ``top_n`` topics by ID, including outliers, with their share of reviews."""
    return (
        topic_info.selectExpr(
            "topic", "count", "name", "sum(count) OVER () AS negative_reviews"
        )
        .selectExpr("*", "count / negative_reviews AS share")
        .orderBy("topic")
        .limit(top_n)
    )
