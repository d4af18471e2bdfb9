"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton is compiled once and broadcast; its size depends on the vocabulary, not the corpus.
Encoding needs no shuffle, and each distinct word is encoded only once per batch.
"""

import json
import os
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import characters, vocabularies
from orderlens.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    list_lengths,
    lengths_to_offsets,
)
from orderlens.llm.rows import make_batched_udf, broadcast_model, with_fields
from orderlens.llm.token_automaton import Merge, TokenAutomaton

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Tokenizer:
    """A byte-level BPE tokenizer. ``added_tokens`` are matched in the input but never inserted."""

    def __init__(
        self,
        vocabulary: Mapping[int, bytes],
        merges: Sequence[Merge],
        added_tokens: Mapping[int, bytes],
    ):
        self.automaton = TokenAutomaton(vocabulary, merges, added_tokens)
        longest_first = sorted(added_tokens.values(), key=len, reverse=True)
        self._literal = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file or a ``.tiktoken`` rank file.

        Defaults to ``DEFAULT_VOCABULARY`` in the directory set by ``TOKENIZER_DIR``.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix == ".tiktoken":
            return cls(*vocabularies.parse_token_ranks(file.read_bytes().splitlines()))
        return cls(*vocabularies.parse_tokenizer_json(json.loads(file.read_bytes())))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = byte_view(texts)
        word_offsets = self._split(data, offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        distinct_word_tokens = list_array(
            *self.automaton.encode_words(*byte_view(words.dictionary))
        )
        word_tokens = distinct_word_tokens.take(words.indices)
        first_word_indices = word_offsets.searchsorted(offsets)
        return list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[first_word_indices]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= self.automaton.size)
        token_bytes = self.automaton.spellings.take(pa.array(flat_ids, mask=is_unknown))
        data, token_offsets = byte_view(token_bytes)
        text_bytes = binary_array(
            data, token_offsets[lengths_to_offsets(list_lengths(ids))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word boundary offsets of all texts, treating each added token as one word."""
        added_token_spans = []
        if self._literal and self._literal.search(data.data):
            for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
                added_token_spans += [
                    match.span()
                    for match in self._literal.finditer(data.data, start, end)
                ]
        is_boundary = _find_word_boundaries(
            data, np.union1d(offsets, np.array(added_token_spans, np.int64))
        )
        for start, end in added_token_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)


def encode(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Encode each text in full into ``token_ids``, replacing any existing column of that name.

    Null and empty texts produce no tokens. All rows are preserved, including duplicates.
    """
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def bpe_encode(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts)

    ids = make_batched_udf(bpe_encode, "array<int>")(F.make_valid_utf8(text_column))
    return with_fields(documents, F.struct(ids), "token_ids")


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into ``decoded``, replacing any existing column of that name.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    broadcast_tokenizer = broadcast_model(df.sparkSession, tokenizer)

    def bpe_decode(ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(ids)

    return with_fields(
        df, F.struct(F.arrow_udf(bpe_decode, "string")(ids_column)), "decoded"
    )


def encode_and_decode(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_tokenizer.value.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_batched_udf(
        bpe_round_trip, "token_ids array<int>, decoded string"
    )
    return with_fields(
        documents,
        round_trip_udf(F.make_valid_utf8(text_column)),
        "token_ids",
        "decoded",
    )


def _find_word_boundaries(data: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries in the text segments delimited by ``segment_offsets``.

    A word is a contraction, a run of letters, numbers or other symbols with one optional leading
    space, or a run of whitespace. A whitespace run excludes its last character if text follows.
    """
    char_classes = characters.classify_bytes(data)
    char_classes[char_classes == characters.MARK] = characters.OTHER
    is_segment_boundary = np.zeros(len(data) + 1, bool)
    is_segment_boundary[segment_offsets] = True
    is_boundary = is_segment_boundary.copy()
    class_changes = char_classes[1:] != char_classes[:-1]
    is_boundary[1:-1] |= class_changes & (data[:-1] != ord(" "))

    last_spaces = np.flatnonzero(
        class_changes
        & (char_classes[:-1] == characters.SPACE)
        & ~is_segment_boundary[1:-1]
    )
    while (is_continuation := ~characters.is_char_start(data[last_spaces])).any():
        last_spaces[is_continuation] -= 1
    is_boundary[last_spaces] = True

    suffix_starts = np.flatnonzero((data == ord("'")) & is_boundary[:-1]) + 1
    remaining_bytes = (
        segment_offsets[segment_offsets.searchsorted(suffix_starts)] - suffix_starts
    )
    for suffix in _CONTRACTIONS:
        matches = suffix_starts[remaining_bytes >= len(suffix)]
        for i, byte in enumerate(suffix):
            matches = matches[data[matches + i] == byte]
        is_boundary[matches] = False
        is_boundary[matches + len(suffix)] = True
    return is_boundary
