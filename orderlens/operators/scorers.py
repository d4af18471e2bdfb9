"""Sentiment scorers that assign each text a star ``label`` and a confidence ``score``."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    aliased_exprs,
    to_sql_literals,
    with_column_evaluated_once,
)
from orderlens.functions.labels import star_label
from orderlens.functions.text import truncate_to_tokens, tokens
from orderlens.operators.joins import skew_aware_join

# The context length of common transformer models. Scorers do not truncate by default; pass this as
# ``max_tokens`` to compare a scorer with such a model on the same input.
MODEL_WINDOW = 512
BATCH_SIZE = 64

# Maps each text to a label ("1 star" to "5 stars") and a confidence.
TextModel = Callable[[list[str]], Sequence[tuple[str, float]]]


class Scorer(Protocol):
    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``label`` and ``score`` for the column named by ``text``; null input yields nulls."""


@dataclass(frozen=True)
class Lexicon:
    """A table of unique lower-case words and their polarities.

    Lexicons of up to ``max_inline`` words are inlined as SQL literals to avoid a shuffle. Larger
    ones are joined instead.
    """

    table: DataFrame
    max_inline: int = 20_000

    @cached_property
    def inline(self) -> dict[str, int] | None:
        """Return the word-to-polarity mapping, or None if it exceeds ``max_inline`` words."""
        rows = self.table.select("word", "polarity").take(self.max_inline + 1)
        return dict(rows) if len(rows) <= self.max_inline else None

    def with_polarities(
        self, df: DataFrame, words_col: str, aligned: bool = True
    ) -> DataFrame:
        """Add ``polarities``: the polarity of each word in ``words_col``, or null if unmatched.

        With ``aligned=False`` the nulls may be dropped, which is faster but loses word positions.
        """
        if self.inline is None:
            return self._join_polarities(df, words_col)
        if not self.inline:
            return df.withColumn(
                "polarities", F.expr(f"transform({words_col}, w -> int(NULL))")
            )
        words_by_polarity = defaultdict(list)
        for word, polarity in sorted(self.inline.items()):
            words_by_polarity[polarity].append(word)
        when_clauses = " ".join(
            f"WHEN w IN ({to_sql_literals(words_by_polarity[value])}) THEN {value}"
            for value in words_by_polarity
        )
        if not aligned:
            words_col = f"filter({words_col}, w -> w IN ({to_sql_literals(sorted(self.inline))}))"
        return df.withColumn(
            "polarities",
            F.expr(f"transform({words_col}, w -> CASE {when_clauses} END)"),
        )

    def _join_polarities(self, df: DataFrame, words_col: str) -> DataFrame:
        hashed = df.withColumn(
            "digest", F.expr(f"sha2(array_join({words_col}, ' '), 256)")
        )
        exploded_words = (
            hashed.select("digest", words_col)
            .distinct()
            .selectExpr("digest", f"posexplode_outer({words_col}) AS (position, word)")
        )
        polarities_by_digest = (
            skew_aware_join(exploded_words, self.table, "word")
            .groupBy("digest")
            .agg(
                *aliased_exprs(
                    polarities="sort_array(collect_list(struct(position, polarity))).polarity"
                )
            )
        )
        return skew_aware_join(hashed, polarities_by_digest, "digest").drop("digest")


@dataclass(frozen=True)
class LexiconScorer:
    """The default offline scorer, built from native Spark expressions only.

    With x the sum of a text's polarities clamped to [-2, 2], the text gets 3 + x stars and a
    confidence of 0.5 + |x| / 4. If ``max_tokens`` is set, texts are truncated to that many tokens.
    """

    lexicon: Lexicon
    max_tokens: int | None = None

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        words = (
            F.slice(tokens(text), 1, self.max_tokens)
            if self.max_tokens
            else tokens(text)
        )
        tokenized = df.withColumn("seen_words", words)
        matched = self.lexicon.with_polarities(tokenized, "seen_words", aligned=False)
        stars = F.expr(
            "aggregate(polarities, 0L, (x, polarity) -> x + coalesce(polarity, 0),"
            " x -> 3 + greatest(-2, least(2, x)))"
        )
        return (
            with_column_evaluated_once(matched, "stars", stars)
            .withColumn("label", star_label("stars"))
            .withColumn("score", F.expr("0.5d + abs(stars - 3) / 4"))
            .drop("seen_words", "polarities", "stars")
        )

    def in_batches(self, batch_size: int = BATCH_SIZE) -> Scorer:
        """Return an equivalent scorer that runs as a Python model in a ``BatchScorer``.

        This uses the same code path as a language model. Like model weights, the lexicon is
        broadcast to every executor and must fit in executor memory.
        """
        lexicon_df = self.lexicon.table.select("word", "polarity")
        broadcast_lexicon = lexicon_df.sparkSession.sparkContext.broadcast(
            lexicon_df.toArrow()
        )

        def load_model() -> TextModel:
            get_polarity = dict(zip(*broadcast_lexicon.value.to_pydict().values())).get
            tokenize = re.compile(r"\w{2,}").findall

            def score_text(text: str) -> tuple[str, float]:
                x = max(
                    -2,
                    min(
                        2, sum(filter(None, map(get_polarity, tokenize(text.lower()))))
                    ),
                )
                return f"{3 + x} stars" if x > -2 else "1 star", 0.5 + abs(x) / 4

            return lambda texts: list(map(score_text, texts))

        return BatchScorer(load_model, batch_size, self.max_tokens)


@dataclass(frozen=True)
class BatchScorer:
    """Runs any Python model on the executors, in batches of ``batch_size`` texts.

    ``load`` is called once per task. The model receives the raw text, truncated after
    ``max_tokens`` tokens if set. Spark sizes partitions by bytes, which is too coarse for a slow
    model, so set ``partitions`` to repartition the input for more parallelism.
    """

    load: Callable[[], TextModel]
    batch_size: int = BATCH_SIZE
    max_tokens: int | None = None
    partitions: int | None = None

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        load_model = self.load
        batch_size = self.batch_size

        @F.pandas_udf("label string, score double")
        def predict(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = load_model()
            for chunk in chunks:
                non_null = chunk.dropna()
                texts, predictions = non_null.tolist(), []
                for start in range(0, len(texts), batch_size):
                    predictions.extend(model(texts[start : start + batch_size]))
                yield pd.DataFrame(
                    predictions, non_null.index, ["label", "score"]
                ).reindex(chunk.index)

        if self.partitions:
            df = df.repartition(self.partitions)
        model_input = (
            truncate_to_tokens(text, self.max_tokens) if self.max_tokens else text
        )
        scored = with_column_evaluated_once(df, "prediction", predict(model_input))
        return scored.select("*", "prediction.*").drop("prediction")
