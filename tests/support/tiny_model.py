"""An untrained stub sentence model for tests that maps each token to a fixed random vector."""

import string

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

_CHARACTERS = string.ascii_lowercase + string.digits
_WORDS = "transaction from to bank banks payment format amount paid across different within the same".split()
TOKENS = [
    "[UNK]",
    "[CLS]",
    "[SEP]",
    *_WORDS,
    *_CHARACTERS,
    *(f"##{character}" for character in _CHARACTERS),
]
TOKEN_VECTORS = np.random.default_rng(0).normal(size=(len(TOKENS), 64)).astype("<f4")

_FLOAT, _INT64 = 1, 7


def build_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(TOKENS)},
            unk_token="[UNK]",
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    return tokenizer


def build_model_files() -> dict[str, bytes]:
    """Return the contents of a model directory, keyed by file name."""
    return {
        "tokenizer.json": build_tokenizer().to_str().encode(),
        "model.onnx": _build_onnx_graph(),
    }


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Serialize (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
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


def _build_onnx_graph() -> bytes:
    """Serialize an ONNX model with a single Gather node, using field numbers from the ONNX specification."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    vocab_size, dim = TOKEN_VECTORS.shape
    embedding_table = _encode_protobuf(
        (1, vocab_size),
        (1, dim),
        (2, _FLOAT),
        (8, "table"),
        (9, TOKEN_VECTORS.tobytes()),
    )
    gather_node = _encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "token_vectors"), (4, "Gather")
    )
    graph = _encode_protobuf(
        (1, gather_node),
        (2, "lookup"),
        (5, embedding_table),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("token_vectors", _FLOAT)),
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))
