import math
from collections import Counter

import pytest

from orderlens.llm import queries
from orderlens.llm.language_id import LanguageModel
from tests.llm import corpora
from tests.support import get_sample_data_dir

TRAINING_TEXTS = {
    "en": "The weather is nothing without the thinking, and the thing is walking.",
    "hi": "यह भाषा हिन्दी है और यह किताब है",
    "pt": "A informação não chegou, e a situação da encomenda não mudou.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, text, language) for language, text in TRAINING_TEXTS.items()]
    rows += [rows[0], (1, "unlabelled", None), (2, None, "xx"), (3, "123", "yy")]
    return LanguageModel.fit(
        corpora.with_conflicting_columns(corpora.documents(spark, rows), "name")
    )


def plain_prediction(text):
    def extract_features(text, order):
        words = [word.strip(",.") for word in text.lower().split()]
        ngrams = [
            f" {w} "[pos : pos + order]
            for w in words
            for pos in range(len(w) + 3 - order)
        ]
        return [ngram for ngram in ngrams if ngram != " "] if order else words

    log_scores = Counter(dict.fromkeys(TRAINING_TEXTS, 0.0))
    for word in extract_features(text, 0):
        for order in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {
                lang: Counter(extract_features(training_text, order))
                for lang, training_text in TRAINING_TEXTS.items()
            }
            if known_features := [
                f
                for f in extract_features(word, order)
                if any(f in c for c in counts_by_lang.values())
            ]:
                break
        unseen_prob = 0.1 / max(counts.total() for counts in counts_by_lang.values())
        for lang, counts in counts_by_lang.items():
            log_scores[lang] += sum(
                math.log(counts[f] / counts.total() or unseen_prob)
                / len(known_features)
                for f in known_features
            )
    [(best_lang, best_score)] = log_scores.most_common(1)
    temperature = math.sqrt(len(extract_features(text, 0)))
    return best_lang, pytest.approx(
        1 / sum(math.exp((s - best_score) / temperature) for s in log_scores.values()),
        1e-5,
    )


def test_known_words_and_backoff_match_reference(spark, model):
    texts = [
        "THE",
        "nação",
        "singing",
        "हिन्दी किताबें",
        "the situação is mudou",
        "ç",
        "a the zzz",
    ]
    predictions = model.predict(corpora.documents(spark, enumerate(texts))).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        map(plain_prediction, texts)
    )
    assert [row.lang_pred for row in predictions[:4]] == ["en", "pt", "en", "hi"]
    assert model.languages == ("en", "hi", "pt")


def test_handles_edge_case_rows(spark, model):
    portuguese_with_english_prefix = "the thing " * 1000 + "não chegou " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ́"),
        (4, "Ωμέγα"),
        (None, "não"),
        (None, "não"),
    ]
    rows += [(5, portuguese_with_english_prefix), (6, "ção" * 200_000)]
    input_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "score", "lang_pred"
    )
    predictions = corpora.collect_records(model.predict(input_df))
    assert [row["lang_pred"] for row in predictions[:3] + predictions[4:]] == [
        "und"
    ] * 3 + ["pt"] * 4
    assert [row["score"] for row in predictions[:4]] == [0, 0, 0, 1 / 3]
    assert corpora.preserves_conflicting_columns(predictions)

    assert (
        corpora.collect_records(model.keep_identified(input_df))
        == corpora.collect_records(input_df)[4:]
    )
    assert model.predict(corpora.documents(spark, [])).collect() == []


def test_low_coverage_indicates_unseen_language(spark, model):
    texts = [
        "The thing is singing",
        "la información del encargo nunca ha llegado " * 20,
        "42",
    ]
    input_df = corpora.documents(spark, enumerate(texts))
    english, spanish, numeric = model.predict(input_df).collect()
    assert (english.coverage, spanish.coverage, numeric.coverage) == (0.75, 0, 0)
    assert spanish.score > 0.9

    assert [row.doc_id for row in model.keep_identified(input_df).collect()] == [0, 1]
    filtered_df = model.keep_identified(input_df, min_coverage=0.25)
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("identify_language")
        == 1
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    input_df = corpora.documents(spark, [(1, "some words"), (2, "42"), (3, None)])
    model = LanguageModel.fit(input_df)
    assert {
        (row.lang_pred, row.score) for row in model.predict(input_df).collect()
    } == {("und", 0)}
    assert [row.doc_id for row in model.keep_identified(input_df).collect()] == [1]


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [(i, corpora.generate_text(i, 100), "common") for i in range(300)] + [
        (0, "xyz " * 5000, "rare")
    ]
    model = LanguageModel.fit(corpora.documents(spark, rows), sample_bytes=20_000)
    words = model.by_order[0].features.to_pylist()
    assert b"xyz" in words and 5000 < sum(map(len, words)) <= 10_000


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in corpora.read_sample_rows("documents", "sf0.01")
    }
    predictions = queries.language_predictions(
        spark, get_sample_data_dir("sf0.01")
    ).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.28 < len(is_correct) / len(predictions) < 0.38
    )
    assert sum(is_correct) / len(is_correct) >= 0.99
    assert all(0 <= row.score <= 1 for row in predictions)
