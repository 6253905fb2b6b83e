"""Batch inference on the executors with a pretrained ONNX sentence encoder."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from txnscreen.filesystem import HadoopFolder
from txnscreen.operators.vectors import DenseEncoder, to_vectors
from txnscreen.scratch import share


class SentenceEncoder(DenseEncoder):
    """Embeds text by mean-pooling its token embeddings and normalizing to unit length.

    Text longer than the model's context window is split into several windows rather than truncated.

    Args:
        model_dir: A directory with `model.onnx` and `tokenizer.json`, available on every executor: an
            absolute path, or the name of a directory or archive distributed by Spark. The model's first
            output must be the token embeddings. If the executors lack the directory, use `broadcast_encoder`.
        window_tokens: The model's maximum sequence length, in tokens.
        windows_per_call: The inference batch size, in windows.
    """

    def __init__(
        self, model_dir: str, window_tokens: int = 256, windows_per_call: int = 64
    ) -> None:
        self.name = f"sentence:{Path(model_dir).name}"
        self._model_args = (model_dir, window_tokens, windows_per_call)

    def encode(self, text: Column) -> Column:
        model_args = self._model_args

        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _LoadedModel(*model_args)
            for texts in batches:
                dict_encoded = texts.dictionary_encode()
                yield model.embed(dict_encoded.dictionary.to_pylist()).take(
                    dict_encoded.indices
                )

        return arrow_udf(embed_texts, "array<float>")(text)


def broadcast_encoder(
    spark: SparkSession, model_dir: str, **options: int
) -> SentenceEncoder:
    """Create an encoder that broadcasts its model from a directory on any file system that Spark can read.

    `model.onnx` must not use external weights. The encoder is valid until the enclosing `scratch_scope` or
    the application ends. `options` are passed to `SentenceEncoder`.
    """
    encoder = SentenceEncoder(model_dir, **options)
    folder = HadoopFolder(spark, model_dir)
    broadcast_files = share(
        spark, (folder.read("tokenizer.json"), folder.read("model.onnx"))
    )
    encoder._model_args = (broadcast_files, *encoder._model_args[1:])
    return encoder


class _LoadedModel:
    """The tokenizer and ONNX session, loaded once per task and limited to that task's single core."""

    def __init__(
        self, source: str | Broadcast, window_tokens: int, windows_per_call: int
    ) -> None:
        # With telemetry on, the runtime starts an uploader per worker and keeps a database in the home directory.
        os.environ.setdefault("ORT_DISABLE_TELEMETRY", "1")
        import onnxruntime
        from tokenizers import Tokenizer

        if isinstance(source, Broadcast):
            tokenizer_bytes, onnx_model = source.value
        else:
            model_dir = SparkFiles.get(source)
            tokenizer_bytes = Path(model_dir, "tokenizer.json").read_bytes()
            onnx_model = f"{model_dir}/model.onnx"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window_tokens - self._tokenizer.num_special_tokens_to_add(
            is_pair=False
        )
        self._windows_per_call = windows_per_call
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(
            onnx_model, options, providers=["CPUExecutionProvider"]
        )

    def embed(self, texts: list[str]) -> pa.Array:
        if not texts:
            return pa.array([], pa.list_(pa.float32()))
        windows = [
            (text_index, ids)
            for text_index, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to reduce padding.
        text_indices, token_ids = zip(
            *sorted(windows, key=lambda window: len(window[1]))
        )
        batch_size = self._windows_per_call
        window_sums = np.concatenate(
            [
                self._token_sums(token_ids[start : start + batch_size])
                for start in range(0, len(text_indices), batch_size)
            ]
        )
        vectors = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(vectors, list(text_indices), window_sums)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
        return to_vectors(vectors.astype(np.float32))

    def _windows(self, text: str) -> list[list[int]]:
        tokens = self._tokenizer.encode(text, add_special_tokens=False)
        tokens.truncate(self._text_tokens)
        encoding = self._tokenizer.post_process(tokens)
        return [window.ids for window in (encoding, *encoding.overflowing)]

    def _token_sums(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.zeros(mask.shape, dtype=np.int64)
        input_ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            input_spec.name: available_inputs[input_spec.name]
            for input_spec in self._network.get_inputs()
        }
        token_embeddings = self._network.run(None, inputs)[0]
        return (token_embeddings * mask[:, :, None]).sum(axis=1, dtype=np.float64)
