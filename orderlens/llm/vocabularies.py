"""Parsers for byte-level BPE tokens and merges in tokenizer JSON and token rank files."""

import base64
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from orderlens.llm.token_automaton import Merge

# Tokenizer JSON maps these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    spellings: dict[int, bytes]
    merges: list[Merge]
    literals: dict[int, bytes]


def parse_tokenizer_json(config: Mapping) -> Vocabulary:
    """Parse the ``tokenizers`` library's JSON format, treating added tokens as literals.

    Truncation and padding are ignored. Any other setting that affects tokenization is rejected.
    """
    _check_supported(config)
    token_ids = config["model"]["vocab"]
    literals = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
    )
    bytes_by_id = {
        token_id: token_text.translate(byte_decoder).encode("latin-1")
        for token_text, token_id in token_ids.items()
        if token_id not in literals or len(token_text) == 1
    }
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [
        Merge(token_ids[left], token_ids[right], token_ids[left + right])
        for left, right in pairs
    ]
    return Vocabulary(bytes_by_id, merges, literals)


def parse_token_ranks(lines: Iterable[bytes]) -> Vocabulary:
    """Parse lines containing a base64-encoded token and its rank.

    Each token's merge pair is recovered by applying all lower-ranked merges to its bytes.
    """
    entries = (line.rpartition(b" ") for line in lines if line.strip())
    bytes_by_rank = dict(
        sorted((int(rank), base64.b64decode(encoded)) for encoded, _, rank in entries)
    )
    known_ranks = {
        token_bytes: rank
        for rank, token_bytes in bytes_by_rank.items()
        if len(token_bytes) == 1
    }
    merges = []
    for rank, token_bytes in bytes_by_rank.items():
        parts = _apply_merges(token_bytes, known_ranks)
        if len(parts) > 2:
            raise ValueError(f"Token {rank} is not a merge of two earlier ones.")
        if len(parts) == 2:
            merges.append(Merge(known_ranks[parts[0]], known_ranks[parts[1]], rank))
            known_ranks[token_bytes] = rank
    return Vocabulary(bytes_by_rank, merges, {})


def _apply_merges(token_bytes: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in token_bytes]
    while True:
        adjacent_pairs = enumerate(
            left + right for left, right in zip(parts, parts[1:])
        )
        candidates = [
            (ranks[pair], index, pair)
            for index, pair in adjacent_pairs
            if pair in ranks
        ]
        if not candidates:
            return parts
        _, index, pair = min(candidates)
        parts[index : index + 2] = [pair]


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config.get("normalizer"),
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "use_regex switched off": not pre_tokenizer.get("use_regex", True),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in config["added_tokens"])
            for option in ("single_word", "lstrip", "rstrip")
        },
    }
    if violations := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"Only plain byte-level BPE is supported, not {', '.join(violations)}."
        )
