"""Tests for the sentiment scorers. All review texts in this module are synthetic."""

import math
import sys
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import Mock, patch

import pytest
from pyspark.ml import PipelineModel

from orderlens.operators import pretrained, sentiment, star_model
from orderlens.operators.scorers import BatchScorer, Lexicon, LexiconScorer
from orderlens.queries.retention import repeat_purchase_by_topic
from orderlens.queries.segments import complaints_by_segment, reviews_with_segment
from orderlens.queries.sentiment import (
    held_out_agreement,
    negative_reviews,
    scorer_comparison,
    train_sentiment_model,
)
from orderlens.queries.sentiment_sql import (
    RULE_BASED_SENTIMENT_SQL,
    WHOLE_TEXT_SENTIMENT_SQL,
)
from orderlens.schemas import COMMENT_COL, PERSON_KEY, PURCHASED, create_summary_df
from tests.support import (
    assert_tables_equal,
    create_order_fact_df,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_rows,
    write_exports,
)
from tests.tiny_models import write_model

LONG_TEXT = "xx " * 511 + "ruim ótimo"
EXPECTED_SCORES = {
    None: (None, None),
    "": ("3 stars", 0.5),
    "nada a dizer": ("3 stars", 0.5),
    "BOM!": ("4 stars", 0.75),
    "bom, bom, bom": ("5 stars", 1.0),
    "Ótimo mas ruim": ("4 stars", 0.75),
    "otimo": ("3 stars", 0.5),
    "ruim\r\nruim atraso": ("1 star", 1.0),
    LONG_TEXT: ("2 stars", 0.75),
}


def scores(spark, scorer, texts):
    texts_df = create_summary_df(
        spark, [[text] for text in texts], {"text": "string"}
    ).coalesce(1)
    scored_rows = to_sorted_rows(scorer(texts_df, "text"))
    assert len(scored_rows) == len(texts)
    return {text: (label, score) for text, label, score in scored_rows}


@pytest.mark.parametrize("way", ["inline", "joined", "batched"])
def test_lexicon_scoring_strategies_return_same_scores(spark, lexicon, way):
    scorer = LexiconScorer(
        replace(lexicon, max_inline=2) if way == "joined" else lexicon, 512
    )
    scorer = scorer.in_batches() if way == "batched" else scorer
    assert (
        scores(spark, scorer, [*EXPECTED_SCORES, *EXPECTED_SCORES]) == EXPECTED_SCORES
    )


def test_texts_are_not_truncated_by_default(spark, scorer):
    assert scores(spark, scorer, [LONG_TEXT]) == {LONG_TEXT: ("4 stars", 0.75)}


def test_batch_scoring_supports_lexicon_above_inline_limit(spark, lexicon):
    scorer = LexiconScorer(replace(lexicon, max_inline=2), 512).in_batches()
    assert (
        isinstance(scorer, BatchScorer)
        and scores(spark, scorer, EXPECTED_SCORES) == EXPECTED_SCORES
    )


def test_batch_scorer_preserves_raw_text_up_to_token_limit(spark):
    prefix = "NÃO é bom!!! 😠 " * 255 + "Aİ, bİ"
    echo_scorer = BatchScorer(lambda: lambda texts: [(text, 0) for text in texts])
    texts = [prefix + "m! e", prefix + "mais texto"]
    assert scores(spark, echo_scorer, texts) == {text: (text, 0) for text in texts}
    model_inputs = scores(spark, replace(echo_scorer, max_tokens=512), texts)
    assert model_inputs == {texts[0]: (texts[0], 0), texts[1]: (prefix, 0)}


def test_whole_text_queries_detect_complaint_after_token_512(spark, tmp_path):
    ids = [str(i) for i in range(52)]
    orders = [{"order_id": i, "customer_id": i, PURCHASED: "2022-01-01"} for i in ids]
    tables = {
        "raw_orders": [*orders, {"order_id": "latest", PURCHASED: "2022-12-01"}],
        "raw_customers": [{"customer_id": i, PERSON_KEY: i} for i in ids],
        "raw_reviews": [
            {"review_id": i, "order_id": i, COMMENT_COL: "xx " * 512 + "atraso"}
            for i in ids
        ],
        "sentiment_lexicon": [{"word": "atraso", "polarity": -1}],
    }
    data_dir = write_exports(tmp_path, tables)
    assert negative_reviews(spark, data_dir).count() == 52
    assert (
        reviews_with_segment(spark, data_dir)
        .where("model_sentiment = 'negative'")
        .count()
        == 52
    )
    assert complaints_by_segment(spark, data_dir).first().n_complaints == 52
    assert repeat_purchase_by_topic(spark, data_dir).first().n_orders == 52


def test_empty_lexicon_scores_text_as_neutral(spark, lexicon):
    scorer = LexiconScorer(Lexicon(lexicon.table.limit(0)))
    assert scores(spark, scorer, ["bom"]) == {"bom": ("3 stars", 0.5)}


@pytest.mark.parametrize(
    "count, batches", [(0, {}), (64, {64: 64}), (131, {64: 128, 3: 3})]
)
def test_batch_scorer_uses_batches_of_64_and_aligns_predictions_with_rows(
    spark, count, batches
):
    scorer = BatchScorer(
        lambda: lambda texts: [(text.upper(), len(texts)) for text in texts]
    )
    predictions = scores(
        spark, scorer, [None, *(f"text, no. {i}" for i in range(count))]
    )
    assert predictions.pop(None) == (None, None)
    assert all(label == text.upper() for text, (label, _) in predictions.items())
    assert Counter(size for _, size in predictions.values()) == batches


def test_sentiment_filter_does_not_score_texts_twice(spark):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(texts):
        scored_count.add(len(texts))
        return [("1 star", 0.9)] * len(texts)

    orders_df = create_order_fact_df(
        spark, [{COMMENT_COL: text} for text in ("um", "dois", " ", None)]
    )
    scored_df = sentiment.with_text_sentiment(
        orders_df, BatchScorer(lambda: predict, partitions=2)
    )
    assert (
        len(sentiment.negative_reviews(scored_df).collect()) == scored_count.value == 2
    )


def test_negation_scope_is_three_tokens(spark, lexicon):
    texts = [
        "bom",
        "Não. Nem é bom",
        "não aa bb bom",
        "não aa bb cc bom",
        "bom não",
        "nada",
    ]
    reviews_df = create_order_fact_df(spark, [{COMMENT_COL: text} for text in texts])
    scored_df = sentiment.with_rule_sentiment(reviews_df, lexicon)
    assert [row[-2] for row in to_sorted_rows(scored_df)] == [
        0.25,
        -0.1877,
        -0.1877,
        0.25,
        0.25,
        0,
    ]
    assert_tables_equal(
        sentiment.with_rule_sentiment(reviews_df, replace(lexicon, max_inline=2)),
        scored_df,
    )


def test_pretrained_classifier_scores_long_texts_in_windows(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    vectors = {"bad": [3, 0, 0, 0, 0], "good": [0, 0, 0, 0, 3]}
    scorer = pretrained.onnx_scorer(
        write_model(tmp_path, vectors, classifier=True), context=2
    )
    confidence = pytest.approx(math.exp(3) / (math.exp(3) + 4))
    mixed_text = "good start bad middle bad end"
    predictions = scores(spark, scorer, ["GOOD", "so bad", mixed_text, None])
    assert predictions.pop(mixed_text)[0] == "1 star"
    assert predictions == {
        "GOOD": ("5 stars", confidence),
        "so bad": ("1 star", confidence),
        None: (None, None),
    }

    translations = {"bom": "good", "ruim": "bad"}
    translating_scorer = pretrained.make_translating_scorer(
        lambda: lambda texts: [*map(translations.get, texts)], scorer
    )
    predictions = scores(spark, translating_scorer, translations)
    assert predictions == {
        "bom": ("5 stars", confidence),
        "ruim": ("1 star", confidence),
    }


def test_transformers_scorer_converts_pipeline_output_to_labels_and_scores(spark):
    scorer = pretrained.transformers_scorer("stars")
    original_load = scorer.load

    def load_mock_model():
        # Mock the transformers library with synthetic predictions.
        mock_transformers = Mock()
        low_confidence_prediction = {"label": "3 stars", "score": 0.25}
        mock_transformers.pipeline.return_value = lambda windows, **kwargs: [
            [
                {"label": "4 stars" if "bom" in text else "1 star", "score": 0.75},
                low_confidence_prediction,
            ]
            for text in windows
        ]
        with patch.dict(sys.modules, transformers=mock_transformers):
            model = original_load()
        mock_transformers.pipeline.assert_called_once_with(
            "text-classification", model="stars"
        )
        return model

    mixed_text = "bom " * 600 + "ruim " * 900
    uneven_windows_text = "x" * 510 + " bom"
    predictions = scores(
        spark,
        replace(scorer, load=load_mock_model),
        ["bom", mixed_text, uneven_windows_text, "", None],
    )
    assert (
        predictions["bom"] == ("4 stars", 0.75)
        and predictions[mixed_text][0] == "1 star"
    )
    assert predictions[uneven_windows_text] == (
        "1 star",
        pytest.approx(0.75 * 510 / 513),
    )
    assert predictions[""] == ("1 star", 0.75) and predictions[None] == (None, None)


def test_text_windows_are_translated_across_tasks_and_reassembled_in_order(spark):
    text = " ".join(f"w{i}😠" for i in range(2000))
    task_count = spark.sparkContext.accumulator(0)

    def translate(windows):
        task_count.add(1)
        return [window[:510].upper() for window in windows]

    def score_exact_match(texts):
        return [
            ("5 stars" if translation == text.upper() else "1 star", 1.0)
            for translation in texts
        ]

    scorer = pretrained.make_translating_scorer(
        lambda: translate, BatchScorer(lambda: score_exact_match, partitions=3)
    )
    predictions = scores(spark, scorer, [text, text, None])
    assert (
        predictions == {text: ("5 stars", 1.0), None: (None, None)}
        and task_count.value == 3
    )


def test_trained_model_beats_majority_class_baseline_on_held_out_reviews(spark):
    predictions_pdf = train_sentiment_model(
        spark, get_sample_data_dir("sf0.01")
    ).toPandas()
    assert predictions_pdf.model_confidence.between(0, 1).all()
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    true_labels = held_out_pdf.review_score.clip(2, 4).map(
        {2: "negative", 3: "neutral", 4: "positive"}
    )
    is_correct = held_out_pdf.model_sentiment == true_labels
    assert is_correct.mean() >= true_labels.value_counts(normalize=True).max() + 0.15
    agreement_rows = held_out_agreement(spark, get_sample_data_dir("sf0.01")).collect()
    assert {row[0]: row.n_agreeing for row in agreement_rows} == is_correct.groupby(
        true_labels
    ).sum().to_dict()

    expected = {"learned": is_correct.sum()}
    baselines = {
        "word_list": WHOLE_TEXT_SENTIMENT_SQL,
        "rules": RULE_BASED_SENTIMENT_SQL,
    }
    for name, sql in baselines.items():
        labels = {
            row[0]: row[-1]
            for row in to_sorted_rows(
                run_duckdb_sql(get_sample_data_dir("sf0.01"), sql)
            )
        }
        expected[name] = (held_out_pdf.order_id.map(labels) == true_labels).sum()
    comparison_rows = scorer_comparison(spark, get_sample_data_dir("sf0.01")).collect()
    assert {row.scorer: row.n_agreeing for row in comparison_rows} == expected


def test_trained_model_ignores_held_out_scores_and_can_be_saved(spark, tmp_path):
    ratings = {"gostei muito": 5, "não gostei": 2}
    training_rows = [
        {COMMENT_COL: text, "review_score": score} for text, score in ratings.items()
    ]
    mislabeled_row = {
        COMMENT_COL: "NÃO GOSTEI",
        "review_score": 4,
        PURCHASED: datetime(2022, 9, 1),
    }
    result = star_model.train_and_predict(
        create_order_fact_df(spark, training_rows + [mislabeled_row] * 5),
        date(2022, 9, 1),
    )
    predictions = to_sorted_rows(
        result.predictions.select("order_id", "held_out", "model_stars")
    )
    assert [row[1:] for row in predictions] == [(False, 5), (False, 2)] + [
        (True, 2)
    ] * 5

    result.model.pipeline.save(str(tmp_path / "model"))
    loaded_model = star_model.StarModel(PipelineModel.load(str(tmp_path / "model")))
    labels = {
        text: label
        for text, (label, _) in scores(spark, loaded_model, ["muito", None]).items()
    }
    assert labels == {"muito": "5 stars", None: None}


def test_predictions_are_null_without_training_data(spark):
    orders_df = create_order_fact_df(
        spark,
        [{COMMENT_COL: "bom", "review_score": 4, PURCHASED: datetime(2022, 9, 1)}],
    )
    result = star_model.train_and_predict(orders_df, date(2022, 9, 1))
    predictions_df = result.predictions.select(
        "model_stars", "model_confidence", "model_sentiment"
    )
    assert result.model is None and to_sorted_rows(predictions_df) == [
        (None, None, None)
    ]
