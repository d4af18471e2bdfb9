"""Word-based language identification, backing off to character n-grams for unseen words.

Follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016). A word seen in any language is scored by its log frequency in each
language. An out-of-vocabulary word is scored by the mean over its longest known n-grams.

The model is trained on a sample of bounded size and broadcast, so prediction needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import characters
from orderlens.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    repeat_indices,
    concat_ranges,
    substrings,
    text_slices,
)
from orderlens.llm.rows import (
    SLICE_BYTES,
    make_batched_udf,
    broadcast_model,
    with_fields,
)

UNDETERMINED = "und"

# Each language adds at least one text to the sample, so inputs with more labels are rejected.
MAX_LANGUAGES = 1000

# The ``order`` value for whole words; an n-gram's order is its length.
_WORD_ORDER = 0

# A feature unseen in a language is treated as this many times rarer than any observed feature.
_UNSEEN_RARITY = 10

_NGRAMS_PER_BATCH = 1 << 19
_COUNTS_SCHEMA = "language int, order int, feature binary, count long"
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "coverage": "double"}
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class _Frequencies:
    """Sparse table of log frequencies by feature and language, for features of one order.

    Frequencies are relative to that of an unseen feature, so missing entries score zero.
    """

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_counts(cls, counts: pa.Table) -> "_Frequencies":
        counts = counts.sort_by([("feature", "ascending"), ("language", "ascending")])
        features = (
            counts["feature"]
            .combine_chunks()
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        languages = counts["language"].to_numpy()
        occurrences = counts["count"].to_numpy()
        totals = np.bincount(languages, occurrences)
        scores = np.log(
            occurrences / totals[languages] * totals.max(initial=1) * _UNSEEN_RARITY
        )
        offsets = lengths_to_offsets(np.bincount(features.indices.to_numpy()))
        return cls(features.dictionary, offsets, languages, scores.astype(np.float32))

    def add_scores(
        self, features: pa.Array, word_indices: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Add feature scores to each word's row of ``sums``; return known-feature counts per word."""
        feature_ids = pc.index_in(features, self.features).fill_null(-1).to_numpy()
        word_indices = word_indices[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        n_entries = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], n_entries)
        flat_indices = (
            np.repeat(word_indices, n_entries) * sums.shape[1] + self.languages[entries]
        )
        sums += np.bincount(flat_indices, self.scores[entries], sums.size).reshape(
            sums.shape
        )
        return np.bincount(word_indices, minlength=len(sums))


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model based on per-language word and n-gram frequencies."""

    languages: tuple[str, ...]
    by_order: tuple[_Frequencies, ...]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        max_ngram: int = 5,
        sample_bytes: int = 16_000_000,
    ) -> "LanguageModel":
        """Train on labelled texts that contain a letter, deduplicated within each language.

        ``sample_bytes`` is split evenly across languages. Whole texts are sampled in hash order,
        at least one per language. The model includes every word and n-gram in the sample.
        """
        labelled_df = training_df.select(
            F.col(language_column).cast("string").alias("name"),
            F.make_valid_utf8(text_column).alias("text"),
        )
        labelled_df = labelled_df.filter(
            F.isnotnull("name") & F.col("text").rlike(_LETTER_PATTERN)
        )
        languages, sample = _sample_texts(labelled_df, sample_bytes)

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                for order in range(1, max_ngram + 1):
                    for ngrams, word_indices in _iter_ngram_batches(
                        batch["feature"], order
                    ):
                        word_rows = batch.select(["language", "count"]).take(
                            word_indices
                        )
                        yield from _aggregate_batch_counts(
                            word_rows["language"], order, ngrams, word_rows["count"]
                        )

        word_counts = _sum_feature_counts(
            sample.mapInArrow(_count_words, _COUNTS_SCHEMA)
        )
        counts = _sum_feature_counts(
            word_counts.mapInArrow(count_ngrams, _COUNTS_SCHEMA)
        ).toArrow()
        counts_by_order = (
            counts.filter(pc.field("order") == order) for order in range(max_ngram + 1)
        )
        return cls(languages, tuple(map(_Frequencies.from_counts, counts_by_order)))

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``lang_pred``, ``score`` and ``coverage``, computed over each full text.

        The score is the normalized likelihood, tempered by the square root of the word count since
        words are not independent. Ties go to the first language in code point order. Coverage is
        the fraction of words in the predicted language's vocabulary. Null texts and texts without
        letters get ``und`` and zeros, as do all texts if the model is empty.
        """
        return with_fields(
            documents, self._verdict(documents, text_column), *_PREDICTION_FIELDS
        )

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.5,
        text_column: str = "text",
        min_coverage: float = 0.0,
    ) -> DataFrame:
        """Return the rows with score > ``min_score`` and coverage >= ``min_coverage``, unchanged.

        The score only compares trained languages, so text in an unseen language scores high for the
        most similar one, but has low coverage. Leave ``min_coverage`` at zero for languages written
        without spaces. An empty model only filters out texts that contain no letters.
        """
        if not self.languages:
            return documents.filter(F.col(text_column).rlike(_LETTER_PATTERN))
        prediction = self._verdict(documents, text_column)
        return documents.filter(
            (prediction["score"] > min_score) & (prediction["coverage"] >= min_coverage)
        )

    def _verdict(self, documents: DataFrame, text_column: str) -> Column:
        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0))
        model_broadcast = broadcast_model(documents.sparkSession, self)

        def identify_language(texts: pa.Array) -> pa.Array:
            return model_broadcast.value._identify(texts)

        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
        )
        return make_batched_udf(identify_language, schema)(
            F.make_valid_utf8(text_column)
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words, n_words = _extract_words(texts)
        words = words.dictionary_encode()
        word_indices = words.indices.to_numpy()
        text_indices = repeat_indices(n_words)
        word_scores, is_known = self._word_scores(words.dictionary)
        scores_by_language = word_scores.T.copy()
        sums = np.column_stack(
            [
                np.bincount(text_indices, row[word_indices], len(texts))
                for row in scores_by_language
            ]
        )
        logits = (sums - sums.max(axis=1, keepdims=True)) / np.sqrt(n_words.clip(1))[
            :, None
        ]
        predicted = np.where(n_words > 0, sums.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted)
        scores = (n_words > 0) / np.exp(logits).sum(axis=1)
        coverage = np.bincount(
            text_indices, is_known[word_indices, predicted[text_indices]], len(texts)
        ) / n_words.clip(1)
        return pa.StructArray.from_arrays(
            [labels, scores, coverage], list(_PREDICTION_FIELDS)
        )

    def _word_scores(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word scores, using n-gram backoff, and an in-vocabulary mask."""
        sums = np.zeros((len(words), len(self.languages)))
        n_matches = self.by_order[_WORD_ORDER].add_scores(
            words, np.arange(len(words)), sums
        )
        is_known = sums > 0
        for order in range(len(self.by_order) - 1, _WORD_ORDER, -1):
            unmatched = np.flatnonzero(n_matches == 0)
            for ngrams, word_indices in _iter_ngram_batches(
                words.take(unmatched), order
            ):
                n_matches += self.by_order[order].add_scores(
                    ngrams, unmatched[word_indices], sums
                )
        return sums / n_matches.clip(1)[:, None], is_known


def _sample_texts(
    df: DataFrame, sample_bytes: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the language names and the sampled texts with their language index.

    Texts are hashed into tiers of geometrically increasing size, at most 1,009 per language. Byte
    totals per tier determine how many tiers fit the budget, without sorting or shuffling any text.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    df = df.withColumns(
        {"lot": text_hash, "tier": F.floor(16 * F.log2(text_hash + 1.0))}
    )
    text_sizes = df.select(
        "name", "tier", "lot", F.octet_length("text").alias("size")
    ).distinct()
    tier_sizes = text_sizes.groupBy("name", "tier").agg(F.sum("size").alias("size"))
    sorted_tiers = F.sort_array(F.collect_list(F.array("tier", "size")))
    tiers_by_language = dict(
        sorted(tier_sizes.groupBy("name").agg(sorted_tiers).take(MAX_LANGUAGES + 1))
    )
    if len(tiers_by_language) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES:,} languages apart.")
    last_tiers = []
    for tier_ids, sizes in (np.array(tiers).T for tiers in tiers_by_language.values()):
        n_within_budget = np.count_nonzero(
            sizes.cumsum() <= sample_bytes / len(tiers_by_language)
        )
        last_tiers.append(tier_ids[max(n_within_budget, 1) - 1])
    cutoffs = {
        "name": pa.array(list(tiers_by_language), pa.string()),
        "language": pa.array(range(len(tiers_by_language)), pa.int32()),
        "last_tier": pa.array(last_tiers, pa.int64()),
    }
    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(cutoffs))), "name"
    )
    return (
        tuple(tiers_by_language),
        joined.filter("tier <= last_tier").select("language", "text").distinct(),
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased words (letter runs with combining marks) and the word count per text."""
    data, offsets = byte_view(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    char_classes = characters.classify_bytes(data)
    in_word = char_classes == characters.LETTER
    marks = np.flatnonzero(char_classes == characters.MARK)
    mark_run_starts = np.maximum.accumulate(
        np.where(char_classes[marks - 1] == characters.MARK, 0, marks)
    )
    in_word[marks] = in_word[mark_run_starts - 1]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = binary_array(data[in_word], lengths_to_offsets(ends - starts))
    return words, np.diff(starts.searchsorted(offsets))


def _iter_ngram_batches(
    words: pa.Array, order: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of character n-grams with the index of each n-gram's source word.

    Words are padded with a space at each end, except for unigrams, as a lone space is uninformative.
    """
    padding = b" " if order > 1 else b""
    data, offsets = byte_view(
        pc.binary_join_element_wise(b"", words.cast(pa.binary()), b"", padding)
    )
    char_offsets = np.append(np.flatnonzero(characters.is_char_start(data)), len(data))
    word_starts = char_offsets.searchsorted(offsets)
    counts = (np.diff(word_starts) - order + 1).clip(0)
    starts = concat_ranges(word_starts[:-1], counts)
    word_indices = repeat_indices(counts)
    for batch_slice in (
        slice(i, i + _NGRAMS_PER_BATCH)
        for i in range(0, len(word_indices), _NGRAMS_PER_BATCH)
    ):
        byte_starts = char_offsets[starts[batch_slice]]
        byte_ends = char_offsets[starts[batch_slice] + order]
        yield substrings(data, byte_starts, byte_ends - byte_starts), word_indices[
            batch_slice
        ]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[row_slice] for row_slice in text_slices(batch["text"], SLICE_BYTES)
        ):
            words, n_words = _extract_words(chunk["text"])
            languages = chunk["language"].take(repeat_indices(n_words))
            yield from _aggregate_batch_counts(
                languages, _WORD_ORDER, words, pa.repeat(1, len(words))
            )


def _aggregate_batch_counts(
    languages: pa.Array, order: int, features: pa.Array, counts: pa.Array
) -> list[pa.RecordBatch]:
    keys = {
        "language": languages,
        "order": np.full(len(features), order, np.int32),
        "feature": features.cast(pa.binary()),
    }
    grouped = pa.table({**keys, "count": counts}).group_by(
        list(keys), use_threads=False
    )
    sums = grouped.aggregate([("count", "sum")]).select([*keys, "count_sum"])
    return sums.rename_columns([*keys, "count"]).to_batches()


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language", "order", "feature").agg(
        F.sum("count").alias("count")
    )
