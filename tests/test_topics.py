"""Tests for topic modelling. The complaints with known topics are synthetic."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations
from operator import truediv

import numpy as np
import pyarrow as pa
import pytest

from orderlens.functions.vectors import (
    from_matrix,
    pairwise_squared_distances,
    normalize_rows,
)
from orderlens.operators import coverage, topics
from orderlens.operators.embeddings import WordVectorEncoder
from orderlens.operators.pretrained import OnnxEncoder
from orderlens.operators.topic_finders import KMeansTopicFinder, DensityTopicFinder
from orderlens.queries import complaints
from orderlens.queries.inputs import load_complaints
from orderlens.queries.retention import repeat_purchase_by_topic
from orderlens.queries.retention_sql import OBSERVED_ORDERS
from orderlens.queries.sentiment import negative_reviews
from orderlens.queries.sentiment_sql import COMPLAINTS
from orderlens.schemas import COMMENT_COL, RESULT_SCHEMAS
from tests.support import (
    create_export_df,
    create_order_fact_df,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_rows,
    tokenize,
)
from tests.tiny_models import write_model

TOPIC_REVIEW_COUNTS = {
    "entrega prazo correio atraso rastreio": 90,
    "peça material quebrou frágil defeito": 70,
    "tamanho modelo cor errado trocado": 50,
    "loja contato resposta vendedor suporte": 30,
}
OUTLIER_TEXTS = ["😠", "abacaxi", "xadrez zebra"]


def create_known_topic_reviews(spark):
    rng = random.Random(3)
    vocabularies = [
        words.split() for words, n in TOPIC_REVIEW_COUNTS.items() for _ in range(n)
    ]
    texts = [" ".join(rng.sample(words, 4)) for words in vocabularies]
    return create_order_fact_df(
        spark, [{COMMENT_COL: text} for text in texts + OUTLIER_TEXTS]
    )


def assert_known_topics_recovered(assignments):
    expected = [
        topic for topic, n in enumerate(TOPIC_REVIEW_COUNTS.values()) for _ in range(n)
    ]
    actual = [
        topic for _, topic in to_sorted_rows(assignments.select("order_id", "topic"))
    ]
    assert actual == expected + [topics.OUTLIER] * len(OUTLIER_TEXTS)


def mean_shared_tokens_per_pair(groups):
    n_shared_tokens = sum(
        math.comb(n, 2)
        for texts in groups
        for n in Counter(
            word for text in texts for word in set(tokenize(text))
        ).values()
    )
    return n_shared_tokens / sum(math.comb(len(texts), 2) for texts in groups)


def assert_coherent_topics(assignments, min_coherence_ratio=1.4):
    inliers = assignments[assignments.topic >= 0]
    sort_keys = [
        (-len(rows), rows.order_id.min()) for _, rows in inliers.groupby("topic")
    ]
    assert sorted(set(inliers.topic)) == list(
        range(len(sort_keys))
    ) and sort_keys == sorted(sort_keys)
    assert 3 <= len(sort_keys) <= 100 and -sort_keys[0][0] <= 0.7 * len(assignments)
    assert len(inliers) >= len(assignments) / 2
    assert assignments.groupby(COMMENT_COL).topic.nunique().max() == 1
    within_topic_overlap = mean_shared_tokens_per_pair(
        [rows[COMMENT_COL] for _, rows in inliers.groupby("topic")]
    )
    assert within_topic_overlap >= min_coherence_ratio * mean_shared_tokens_per_pair(
        [assignments[COMMENT_COL]]
    )


@pytest.fixture(scope="module")
def assigned(spark):
    return complaints.assign_topics(spark, get_sample_data_dir("sf0.01")).toPandas()


def test_every_negative_review_gets_a_coherent_topic(assigned):
    expected_reviews = run_duckdb_sql(get_sample_data_dir("sf0.01"), COMPLAINTS).select(
        ["order_id", COMMENT_COL]
    )
    assert sorted(zip(assigned.order_id, assigned[COMMENT_COL])) == sorted(
        to_sorted_rows(expected_reviews)
    )
    assert_coherent_topics(assigned)


def test_density_based_topics_are_coherent(spark):
    reviews = negative_reviews(spark, get_sample_data_dir("sf0.01"))
    assert_coherent_topics(
        topics.assign_topics(reviews, DensityTopicFinder()).toPandas()
    )


def test_topic_summary_matches_assignments_after_repartitioning(spark, assigned):
    reviews = load_complaints(spark, get_sample_data_dir("sf0.01")).repartition(5)
    summary = topics.describe_topics(topics.assign_topics(reviews))
    comments_by_topic = {
        topic: list(rows[COMMENT_COL]) for topic, rows in assigned.groupby("topic")
    }
    term_counts = {
        topic: Counter(tokenize(" ".join(texts)))
        for topic, texts in comments_by_topic.items()
    }
    corpus_counts = sum(term_counts.values(), Counter())
    mean_tokens_per_topic = corpus_counts.total() / len(term_counts)

    summary_rows = sorted(to_sorted_rows(summary))
    assert [row[0] for row in summary_rows] == sorted(comments_by_topic)
    for topic, size, name, terms, examples in summary_rows:
        weights = {
            t: n * math.log(1 + mean_tokens_per_topic / corpus_counts[t])
            for t, n in term_counts[topic].items()
        }
        assert terms == sorted(weights, key=lambda term: (-weights[term], term))[:10]
        assert size == len(comments_by_topic[topic]) and name == "_".join(
            [str(topic), *terms[:4]]
        )
        distinct_comments = set(comments_by_topic[topic])
        assert (
            len(distinct_comments.intersection(examples))
            == len(examples)
            == min(3, len(distinct_comments))
        )

    expected_top_topics = [
        (*row[:3], len(assigned), row[1] / len(assigned)) for row in summary_rows[:10]
    ]
    assert (
        complaints.top_complaint_topics(spark, get_sample_data_dir("sf0.01")).collect()
        == expected_top_topics
    )


def test_repeat_rates_match_topic_assignments(spark):
    assignments = topics.assign_topics(
        negative_reviews(spark, get_sample_data_dir("sf0.01"))
    ).toPandas()
    observed = run_duckdb_sql(
        get_sample_data_dir("sf0.01"),
        f"SELECT order_id, repeat_90d FROM {OBSERVED_ORDERS}",
    )
    orders = observed.to_pandas().merge(assignments, how="left")
    rates = repeat_purchase_by_topic(spark, get_sample_data_dir("sf0.01")).collect()
    assert {row.topic for row in rates} == set(orders.topic.dropna())
    for row in rates:
        expected_rates = orders.repeat_90d.groupby(orders.topic == row.topic).mean()
        assert (row.repeat_rate, row.baseline_rate) == pytest.approx(
            (expected_rates[True], expected_rates[False])
        )


def test_recovers_known_topics(spark):
    reviews = create_known_topic_reviews(spark)
    assert_known_topics_recovered(topics.assign_topics(reviews))


def generate_themed_reviews(
    spark,
    n_themes,
    vocab_size,
    reviews_per_theme,
    words_per_review,
    suffix="",
    more_texts=(),
):
    """Generate reviews with a disjoint vocabulary per theme and the theme as the order ID prefix."""
    rng = random.Random(5)

    def generate_text(theme):
        return (
            " ".join(
                f"t{theme}w{word}"
                for word in rng.sample(range(vocab_size), words_per_review)
            )
            + suffix
        )

    texts = {
        f"{theme}-{i}": generate_text(theme)
        for theme in range(n_themes)
        for i in range(reviews_per_theme)
    }
    texts |= {f"more-{i}": text for i, text in enumerate(more_texts)}
    return spark.createDataFrame(
        pa.table({"order_id": list(texts), COMMENT_COL: list(texts.values())})
    )


@pytest.mark.parametrize(
    "shape, suffix, coherence",
    [
        ((80, 40, 100, 8), "", 1.4),
        ((4, 1500, 5000, 6), "", 1.4),
        # All pairs share the suffix and few other tokens, so no clustering can score much higher.
        ((4, 1500, 5000, 6), " ruim", 1.01),
    ],
)
def test_recovers_themes_with_large_vocabularies(spark, shape, suffix, coherence):
    assignments = topics.assign_topics(
        generate_themed_reviews(spark, *shape, suffix)
    ).toPandas()
    assert_coherent_topics(assignments, coherence)
    inliers = assignments[assignments.topic >= 0]
    topic_theme_counts = inliers.groupby(
        ["topic", inliers.order_id.str.partition("-")[0]]
    ).size()
    assert topic_theme_counts.groupby("topic").max().sum() >= 0.9 * len(assignments)


def test_rare_complaint_gets_own_topic_in_large_corpus(spark):
    rare_text = "bateria explodiu durante carga"
    reviews = generate_themed_reviews(
        spark, 10, 40, 4000, 8, more_texts=[rare_text] * 60
    )
    assignments = topics.assign_topics(reviews).toPandas()
    (topic,) = set(assignments.topic[assignments[COMMENT_COL] == rare_text])
    assert topic != topics.OUTLIER and (assignments.topic == topic).sum() == 60


@pytest.mark.parametrize(
    "finder, n_phrases",
    [
        (KMeansTopicFinder(), 600),
        (DensityTopicFinder(), 600),
        (DensityTopicFinder(), 10),
    ],
)
def test_finds_rare_theme_with_varied_wording_among_duplicate_texts(
    spark, finder, n_phrases
):
    rng = random.Random(1)
    words = "bateria explodiu durante carga fumaça queimou tomada faísca cheiro derreteu cabo fogo"
    rare_texts = [
        " ".join(tokens)
        for tokens in rng.sample(list(combinations(words.split(), 6)), 60)
    ]
    common_texts = [
        " ".join(f"t{i % 10}w{w}" for w in rng.sample(range(40), 8))
        for i in range(n_phrases)
    ]
    reviews = generate_themed_reviews(
        spark, 10, 40, 1000, 8, "", rare_texts + common_texts * (30_000 // n_phrases)
    )
    assignments = topics.assign_topics(reviews, finder).toPandas()
    (topic,) = set(assignments.topic[assignments[COMMENT_COL].isin(rare_texts)])
    assert topic != topics.OUTLIER and (assignments.topic == topic).sum() == 60


def test_finds_centres_for_all_uncovered_clusters_across_multiple_passes(spark):
    rng = np.random.default_rng(0)
    true_centres = normalize_rows(rng.normal(size=(40, 32)))
    cluster_sizes = [50] + [5] * 19 + [4] * 10 + [1] * 10
    matrix = np.repeat(true_centres, cluster_sizes, axis=0) + rng.normal(
        scale=0.01, size=(sum(cluster_sizes), 32)
    )
    points = spark.createDataFrame(pa.table({"point": from_matrix(matrix)}))
    new_centres = coverage.find_uncovered_centres(
        points, true_centres[:1], 0.3, 5, seeds_per_pass=16
    )
    assert sorted(
        pairwise_squared_distances(new_centres, true_centres).argmin(axis=1)
    ) == list(range(1, 20))


def test_saved_model_assigns_new_complaints_to_existing_topics(spark, tmp_path):
    topics.fit_topics(create_known_topic_reviews(spark)).model.save(spark, tmp_path)
    model = topics.TopicModel.load(spark, tmp_path)
    assert_known_topics_recovered(model.assign(create_known_topic_reviews(spark)))
    new_reviews = create_order_fact_df(
        spark,
        [
            {COMMENT_COL: text}
            for text in ("Vendedor sem RESPOSTA", "quebrou", "inédito")
        ],
    )
    assert [
        row.topic for row in model.assign(new_reviews).orderBy("order_id").collect()
    ] == [3, 1, -1]


def test_new_complaints_are_similar_to_training_reviews_in_same_topic(spark):
    assignments = complaints.apply_saved_topics(
        spark, get_sample_data_dir("sf0.1")
    ).toPandas()
    train_reviews = assignments[~assignments.is_new]
    new_reviews = assignments[assignments.is_new]
    assert_coherent_topics(train_reviews)
    assert (
        assignments.groupby(COMMENT_COL).topic.nunique().max() == 1
        and (new_reviews.topic == -1).mean() <= 0.6
    )

    def count_shared_tokens_and_pairs(*groups):
        left_counts, right_counts = (
            Counter(w for t in group[COMMENT_COL] for w in set(tokenize(t)))
            for group in groups
        )
        return sum(
            n * right_counts[word] for word, n in left_counts.items()
        ), math.prod(map(len, groups))

    within_topic_counts = [
        count_shared_tokens_and_pairs(
            train_reviews[train_reviews.topic == t], new_reviews[new_reviews.topic == t]
        )
        for t in range(train_reviews.topic.max() + 1)
    ]
    assert truediv(*map(sum, zip(*within_topic_counts))) >= 1.3 * truediv(
        *count_shared_tokens_and_pairs(train_reviews, new_reviews)
    )

    early_cutoff_assignments = complaints.apply_saved_topics(
        spark, get_sample_data_dir("sf0.001"), date(2021, 2, 1)
    )
    assert {row.topic for row in early_cutoff_assignments.collect()} == {None}


def test_word_vector_encoder_maps_translations_to_same_embedding(spark):
    word_vectors = {"atraso": [3, 0], "delay": [3, 0], "caixa": [0, 4], "de": [0, 0]}
    vector_table = create_export_df(
        spark,
        "word_vectors",
        ({"word": w, "vector": v} for w, v in word_vectors.items()),
    )
    texts = ["Atraso de", "DELAY, delay", "caixa delay", "de", "😠", "😠"]
    encoded = WordVectorEncoder(vector_table)(
        create_order_fact_df(spark, [{COMMENT_COL: text} for text in texts]),
        COMMENT_COL,
    )
    embeddings = [row.point for row in encoded.orderBy("order_id").collect()]
    assert embeddings == [[1, 0], [1, 0], pytest.approx([0.6, 0.8]), *[[0, 0]] * 3]


@pytest.mark.parametrize(
    "query", [complaints.embedding_topics, complaints.density_topics]
)
def test_density_queries_cover_all_complaints(spark, query):
    topic_sizes = {
        row.topic: row["count"]
        for row in query(spark, get_sample_data_dir("sf0.01")).collect()
    }
    total = negative_reviews(spark, get_sample_data_dir("sf0.01")).count()
    assert (
        sum(topic_sizes.values()) == total
        and topic_sizes.pop(topics.OUTLIER, 0) <= total / 2
    )
    assert 3 <= len(topic_sizes) <= 100 and topic_sizes[0] <= 0.7 * total


def test_density_finder_infers_topic_count_from_pretrained_embeddings(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    word_vectors = {
        word: [
            1.0 if axis == topic else -0.2 for axis in range(len(TOPIC_REVIEW_COUNTS))
        ]
        for topic, words in enumerate(TOPIC_REVIEW_COUNTS)
        for word in words.split()
    }
    encoder = OnnxEncoder(
        write_model(tmp_path, word_vectors, classifier=False),
        len(TOPIC_REVIEW_COUNTS),
        context=3,
    )
    reviews = create_known_topic_reviews(spark)
    assert_known_topics_recovered(
        topics.assign_topics(reviews, DensityTopicFinder(), encoder)
    )


@pytest.mark.parametrize(
    "text, count, expected",
    [
        ("ruim", 50, []),
        ("ruim", 51, [(0, 51, "0_ruim", ["ruim"], ["ruim"])]),
        ("😠", 51, [(-1, 51, "-1", [], ["😠"])]),
    ],
)
def test_topics_require_more_than_fifty_reviews_and_allow_identical_texts(
    spark, text, count, expected
):
    summary = topics.describe_topics(
        topics.assign_topics(create_order_fact_df(spark, [{COMMENT_COL: text}] * count))
    )
    assert summary.dtypes == list(RESULT_SCHEMAS["negative_review_topics"].items())
    assert to_sorted_rows(summary) == expected
