"""Synthetic ONNX models for tests, small enough to verify by hand.

Each model looks up one embedding per token, and the classifier sums these into logits. The few
required protobuf fields are encoded directly to avoid a test dependency on the ``onnx`` package.
"""

from pathlib import Path

import numpy as np

_FLOAT, _INT64 = 1, 7


def write_model(
    model_dir: Path, word_vectors: dict[str, list[float]], classifier: bool
) -> str:
    """Write an ONNX model and tokenizer to ``model_dir``. Unknown words map to the zero vector."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    embedding_dim = len(next(iter(word_vectors.values())))
    # The padding embedding is deliberately large so that unmasked padding corrupts the result.
    embeddings = {
        "[PAD]": [99.0] + [0.0] * (embedding_dim - 1),
        "[UNK]": [0.0] * embedding_dim,
        **word_vectors,
    }
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate(embeddings)}, "[UNK]")
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    nodes = [_encode_node("Gather", ["table", "input_ids"], "tokens")]
    if classifier:
        equation = (
            _encode_field(1, "equation")
            + _encode_field(4, "btw,bt->bw")
            + _encode_field(20, 3)
        )
        nodes.append(_encode_node("CastLike", ["attention_mask", "table"], "mask"))
        nodes.append(
            _encode_node("Einsum", ["tokens", "mask"], "logits")
            + _encode_field(5, equation)
        )
    raw_data = np.array(list(embeddings.values()), "<f4").tobytes()
    shape = _encode_field(1, len(embeddings), embedding_dim)
    weights = (
        shape
        + _encode_field(2, _FLOAT)
        + _encode_field(8, "table")
        + _encode_field(9, raw_data)
    )
    graph = (
        _encode_field(1, *nodes)
        + _encode_field(2, "tiny")
        + _encode_field(5, weights)
        + _encode_field(
            11,
            _encode_tensor_info("input_ids", _INT64),
            _encode_tensor_info("attention_mask", _INT64),
        )
        + _encode_field(
            12, _encode_tensor_info("logits" if classifier else "tokens", _FLOAT)
        )
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 17))
    )
    return str(model_dir)


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return (
        _encode_field(1, *inputs) + _encode_field(2, output) + _encode_field(4, op_type)
    )


def _encode_tensor_info(name: str, elem_type: int) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, elem_type))
    )


def _encode_field(field_number: int, *values: int | str | bytes) -> bytes:
    encoded = b""
    for value in values:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
