import base64
import hashlib
import json
import os
import pickle
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import bpe, queries, vocabularies
from orderlens.llm.arrays import byte_view
from orderlens.llm.token_automaton import Merge, TokenAutomaton
from tests.llm import corpora
from tests.support import get_sample_data_dir

BYTE_VOCAB = {byte: bytes([byte]) for byte in range(256)}
TEXT_FRAGMENTS = [
    *"'stredvmlS \t\n\r\x0b\x1c\x85\xa0 ​　0٣²!<|é́漢😠\x00",
    *("'ll", "'re", "  ", "<|endoftext|>", "endoftext|>", " the"),
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return tokenizers.Tokenizer.from_file(str(vocabulary_file))


def reference_token_ids(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocabulary = dict(BYTE_VOCAB)
    merges = []
    token_ids = list(b"ab" if seed % 2 else b"abc")
    for merged in range(256, 296):
        left, right = (
            rng.choice(token_ids[: rng.randint(2, len(token_ids))]) for _ in range(2)
        )
        vocabulary[merged] = vocabulary[left] + vocabulary[right]
        merges.append(Merge(left, right, merged))
        token_ids.append(merged)
    automaton = TokenAutomaton(vocabulary, merges, {})
    words = [bytes(rng.choices(b"aabbc", k=rng.randint(1, 30))) for _ in range(200)]

    labels, offsets = automaton.encode_words(*byte_view(pa.array(words)))
    paths = [path.tolist() for path in np.split(labels, offsets[1:-1])]
    assert paths == [apply_merges_in_order(word, merges) for word in words]

    reachable_tokens = [
        token
        for token in token_ids
        if apply_merges_in_order(vocabulary[token], merges) == [token]
    ]
    pairs = [[a, b] for a in reachable_tokens for b in reachable_tokens]
    expected_arcs = [
        apply_merges_in_order(vocabulary[a] + vocabulary[b], merges) == [a, b]
        for a, b in pairs
    ]
    assert automaton.has_arc(*np.array(pairs).T).tolist() == expected_arcs


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=12
    )
)
def test_edge_case_texts_match_reference_and_round_trip(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_all_tokens_and_long_words(tokenizer, library):
    texts = [
        library.decode([token], skip_special_tokens=False) for token in range(50_257)
    ]
    texts += [
        "a" * 100_001,
        " " * 5000 + "x",
        "-" * 9999,
        corpora.generate_text(1, 9000).replace(" ", ""),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_encode_matches_reference_across_unicode_scripts(tokenizer, library):
    code_points = (
        code_point
        for code_point in range(0, 0x34000, 3)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_pickled_tokenizer_stays_small_after_use(tokenizer):
    tokenizer.encode(pa.array(["some words"]))
    assert len(pickle.dumps(tokenizer)) < 8_000_000


def test_rank_file_encoding_matches_tiktoken():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    split_pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    reference = tiktoken.Encoding(
        "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [row["text"] for row in corpora.read_sample_rows("documents")]
    texts.append(b"".join(ranks).decode(errors="ignore"))
    actual = bpe.Tokenizer.from_file(path).encode(pa.array(texts))
    assert actual.to_pylist() == list(map(reference.encode_ordinary, texts))


def test_rejects_unsupported_config_and_out_of_order_merges(vocabulary_file):
    config = json.loads(vocabulary_file.read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="normalizer"):
        vocabularies.parse_tokenizer_json({**config, "normalizer": {"type": "NFC"}})
    with pytest.raises(ValueError, match="before a merge makes it"):
        TokenAutomaton(
            {**BYTE_VOCAB, 256: b"ab", 257: b"abc"},
            [Merge(256, 99, 257), Merge(97, 98, 256)],
            {},
        )


def test_edge_case_rows_are_preserved_and_round_trip(spark, tokenizer, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 500_000),
    ]
    input_df = corpora.with_conflicting_columns(
        corpora.documents(spark, rows), "token_ids", "decoded"
    )
    results = corpora.collect_records(
        bpe.decode(bpe.encode(input_df, tokenizer), tokenizer)
    )
    assert [(row["doc_id"], row["decoded"]) for row in results] == [
        (i, t or "") for i, t in rows
    ]
    assert [row["token_ids"] for row in results] == reference_token_ids(
        library, [text for _, text in rows]
    )
    assert corpora.preserves_conflicting_columns(results)
    assert (
        bpe.encode_and_decode(corpora.documents(spark, []), tokenizer).collect() == []
    )


def test_decode_matches_reference_for_malformed_id_lists(tokenizer, library):
    truncated_emoji_ids = library.encode("a😠").ids[:-1]
    ids = pa.array(
        [None, [None, -5, 64, 10**6], truncated_emoji_ids], pa.list_(pa.int32())
    )
    assert tokenizer.decode(ids).to_pylist() == [
        "",
        "a",
        library.decode(truncated_emoji_ids),
    ]


def test_bpe_round_trip_query_matches_reference_digests(spark, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = corpora.read_sample_rows("documents")
    expected = [
        (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(row["text"]))
        for row, ids in zip(
            rows, reference_token_ids(library, [row["text"] for row in rows])
        )
    ]
    assert sorted(
        queries.bpe_round_trip(spark, get_sample_data_dir("sf0.001")).collect()
    ) == sorted(expected)
