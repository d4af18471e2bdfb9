"""Pretrained model inference on executors, as an alternative to the lexicon and the LSA encoder.

An ONNX model is a folder with ``model.onnx`` and ``tokenizer.json`` that every executor can read,
for example one shipped with ``spark-submit --archives``. Executors need ``onnxruntime`` and
``tokenizers``. Texts that exceed the model's context length are split into windows whose outputs
are averaged, so nothing is truncated.
"""

import os
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import with_column_evaluated_once
from orderlens.functions.labels import star_label
from orderlens.functions.text import text_windows
from orderlens.functions.vectors import from_matrix, normalize_rows
from orderlens.operators.joins import skew_aware_join
from orderlens.operators.scorers import (
    BATCH_SIZE,
    MODEL_WINDOW,
    BatchScorer,
    Scorer,
    TextModel,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Translator = Callable[[list[str]], list[str]]
# Maps each text window to its class probabilities for one to five stars.
WindowModel = Callable[[list[str]], Sequence[Sequence[float]]]

_LABELS = ("1 star", "2 stars", "3 stars", "4 stars", "5 stars")
# The tokenizer adds one special token before the text and one after it.
_MARKER_TOKENS = 2
_WINDOW_CHARS = MODEL_WINDOW - _MARKER_TOKENS


def onnx_scorer(
    folder: str, context: int = MODEL_WINDOW, partitions: int | None = None
) -> BatchScorer:
    """Return a scorer for an ONNX classifier that outputs logits for one to five stars."""

    def load_model() -> TextModel:
        predict = _load_onnx_model(folder, context, _softmax)

        def classify(texts: list[str]) -> list[tuple[str, float]]:
            return [
                (_LABELS[probs.argmax()], float(probs.max()))
                for probs in predict(texts)
            ]

        return classify

    return BatchScorer(load_model, partitions=partitions)


@dataclass(frozen=True)
class WindowScorer:
    """Scores a text by the length-weighted mean of the class probabilities of its windows.

    Each window is a separate row, so setting ``partitions`` distributes even a single long text
    across tasks. Texts are deduplicated before scoring.
    """

    load: Callable[[], WindowModel]
    batch_size: int = BATCH_SIZE
    partitions: int | None = None

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        weighted_sums = (
            F.expr(f"sum(answer[{i}] * length(piece))") for i in range(len(_LABELS))
        )
        aggregated = _aggregate_window_predictions(
            df,
            text,
            self.load,
            "array<double>",
            F.array(*weighted_sums).alias("star_sums"),
            self,
        )
        score_sql = (
            "array_max(star_sums) / aggregate(star_sums, 0d, (total, x) -> total + x)"
        )
        return (
            aggregated.withColumn(
                "stars", F.expr("array_position(star_sums, array_max(star_sums))")
            )
            .withColumns({"label": star_label("stars"), "score": F.expr(score_sql)})
            .drop("star_sums", "stars")
        )


def transformers_scorer(model: str, partitions: int | None = None) -> WindowScorer:
    """Return a scorer for a five-star ``transformers`` classifier, given its name or path.

    Executors need ``transformers``. Window length in characters is capped at the model's token limit.
    """

    def load_model() -> WindowModel:
        try:
            from transformers import pipeline
        except ImportError as error:
            raise ImportError(
                "This scorer needs transformers on the executors."
            ) from error
        classifier = pipeline("text-classification", model=model)

        def predict_proba(windows: list[str]) -> list[list[float]]:
            predictions = classifier(windows, batch_size=BATCH_SIZE, top_k=None)
            probs = np.zeros((len(windows), len(_LABELS)))
            for i, prediction in enumerate(predictions):
                for label_score in prediction:
                    probs[i, _LABELS.index(label_score["label"])] = label_score["score"]
            return probs.tolist()

        return predict_proba

    return WindowScorer(load_model, partitions=partitions)


def make_translating_scorer(
    load_translator: Callable[[], Translator], scorer: BatchScorer | WindowScorer
) -> Scorer:
    """Return a scorer that translates each text into the model's language before scoring it.

    Windows are translated independently and concatenated in order, so ``scorer`` receives the full
    translation.
    """

    def translate_and_score(df: DataFrame, text: str) -> DataFrame:
        sorted_windows_sql = "sort_array(collect_list(struct(position, answer))).answer"
        translation_expr = F.expr(
            f"array_join({sorted_windows_sql}, ' ') AS translation"
        )
        translated = _aggregate_window_predictions(
            df, text, load_translator, "string", translation_expr, scorer
        )
        return scorer(translated, "translation").drop("translation")

    return translate_and_score


@dataclass(frozen=True)
class OnnxEncoder:
    """A sentence encoder that mean-pools an ONNX model's ``width``-dimensional token embeddings."""

    folder: str
    width: int
    context: int = MODEL_WINDOW

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        folder = self.folder
        width = self.width
        context = self.context

        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = _load_onnx_model(folder, context, _mean_pool)
            for batch in batches:
                texts = batch.to_pylist()
                embeddings = np.zeros((len(batch), width), np.float32)
                for start in range(0, len(texts), BATCH_SIZE):
                    embeddings[start : start + BATCH_SIZE] = predict(
                        texts[start : start + BATCH_SIZE]
                    )
                yield from_matrix(normalize_rows(embeddings))

        return df.withColumn("point", encode(text))


def _aggregate_window_predictions(
    df: DataFrame,
    text: str,
    load_model: Callable[[], WindowModel | Translator],
    prediction_type: str,
    agg_expr: Column,
    scorer: BatchScorer | WindowScorer,
) -> DataFrame:
    """Run the model on each text window and add the per-text aggregate ``agg_expr``.

    ``agg_expr`` can reference a window's ``position``, text (``piece``) and prediction (``answer``).
    The result is null for null texts. ``scorer`` only supplies the batch size and partition count.
    """
    batch_size = scorer.batch_size

    @F.pandas_udf(prediction_type)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for batch in batches:
            window_texts, predictions = batch.tolist(), []
            for start in range(0, len(window_texts), batch_size):
                predictions.extend(model(window_texts[start : start + batch_size]))
            yield pd.Series(predictions, dtype=object)

    keyed = df.withColumn("text_digest", F.unhex(F.sha2(text, 256)))
    distinct_texts = keyed.select("text_digest", text).distinct()
    explode_expr = F.posexplode(text_windows(text, _WINDOW_CHARS)).alias(
        "position", "piece"
    )
    windows = distinct_texts.select("text_digest", explode_expr)
    if scorer.partitions:
        windows = windows.repartition(scorer.partitions)
    window_predictions = with_column_evaluated_once(windows, "answer", predict("piece"))
    text_predictions = window_predictions.groupBy("text_digest").agg(agg_expr)
    return skew_aware_join(keyed, text_predictions, "text_digest").drop("text_digest")


def _softmax(logits: np.ndarray, mask: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _mean_pool(vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return (vectors * mask[:, :, None]).sum(axis=1) / mask.sum(
        axis=1, keepdims=True
    ).clip(min=1)


def _load_onnx_model(
    folder: str,
    context: int,
    postprocess: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Callable[[list[str]], np.ndarray]:
    """Return a function mapping each text to the length-weighted mean of its window outputs.

    ``postprocess`` is applied to the raw model output and attention mask before averaging.
    """
    try:
        import onnxruntime
        from tokenizers import Tokenizer
    except ImportError as error:
        raise ImportError(
            "Pretrained models need orderlens[onnx] on the executors."
        ) from error

    tokenizer = Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
    tokenizer.enable_truncation(context)
    tokenizer.no_padding()
    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(os.path.join(folder, "model.onnx"), options)
    input_names = [model_input.name for model_input in session.get_inputs()]

    def run_batch(windows: list[list[int]]) -> np.ndarray:
        lengths = np.array(list(map(len, windows)))
        mask = (np.arange(max(lengths.max(), 1)) < lengths[:, None]).astype(np.int64)
        ids = np.zeros_like(mask)
        ids[mask == 1] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(mask),
        }
        return postprocess(
            session.run(None, {name: inputs[name] for name in input_names})[0], mask
        )

    def predict(texts: list[str]) -> np.ndarray:
        encodings_by_text = [
            [encoding, *encoding.overflowing]
            for encoding in tokenizer.encode_batch(texts)
        ]
        windows = [
            encoding.ids for encodings in encodings_by_text for encoding in encodings
        ]
        outputs = np.vstack(
            [
                run_batch(windows[start : start + BATCH_SIZE])
                for start in range(0, len(windows), BATCH_SIZE)
            ]
        )
        weights = np.array([[max(len(window), 1)] for window in windows])
        offsets = np.cumsum([0, *map(len, encodings_by_text[:-1])])
        return np.add.reduceat(outputs * weights, offsets) / np.add.reduceat(
            weights, offsets
        )

    return predict
