"""Tests for the word count and sentence encoders."""

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import by_hand, tiny_model
from tests.support.rows import as_dicts, frame
from txnscreen.operators.encoders import WORD_COUNT_ENCODER, count_words
from txnscreen.operators.sentence_encoder import SentenceEncoder, broadcast_encoder

TEXTS = st.text("aAbZ019 .,-_\n\x00éİ振", max_size=30)


def cosines(queries, entries):
    entry_vectors = [by_hand.word_counts(entry) for entry in entries]
    return [
        [by_hand.cosine(by_hand.word_counts(query), vector) for vector in entry_vectors]
        for query in queries
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=8))
def test_count_words_extracts_ascii_alphanumeric_tokens(texts):
    embeddings = count_words(
        pa.array(["skipped", *texts], pa.string()).slice(1)
    ).to_pylist()
    for text, embedding in zip(texts, embeddings, strict=True):
        if text is None:
            assert embedding is None
        else:
            word_counts = list(zip(embedding["words"], embedding["word_counts"]))
            assert word_counts == sorted(by_hand.word_counts(text).items())


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.lists(TEXTS, min_size=1, max_size=5))
def test_similarity_is_the_cosine_of_word_counts(queries, entries):
    scores = WORD_COUNT_ENCODER.similarities(
        pa.array(queries), count_words(pa.array(entries))
    )
    np.testing.assert_allclose(scores, cosines(queries, entries))


def test_similarity_matches_reference_with_skewed_word_frequencies():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.zipf(1.3, rng.integers(12)))) for _ in range(300)]
    queries, entries = texts[:100], texts[50:]

    scores = WORD_COUNT_ENCODER.similarities(
        pa.array(queries), count_words(pa.array(entries))
    )

    np.testing.assert_allclose(scores, cosines(queries, entries), rtol=1e-14)


def test_similarity_uses_all_words_when_vocabulary_exceeds_tile_size():
    words = [f"w{i}" for i in range(10_000)]
    full_text = pa.array([" ".join(words)])
    suffix_embedding = count_words(pa.array([" ".join(words[3600:])]))
    assert WORD_COUNT_ENCODER.similarities(full_text, suffix_embedding)[
        0, 0
    ] == pytest.approx(0.8)


def test_sentence_encoder_pools_every_window_of_a_long_text(spark, sentence_model_dir):
    texts = ["Bank to bank", "Bank to bank", "", None, "amount " * 20 + "paid " * 30]
    encoder = SentenceEncoder(sentence_model_dir, window_tokens=12, windows_per_call=3)
    df = frame(spark, "text string", [{"text": text} for text in texts]).coalesce(1)

    embedded_rows = as_dicts(df.withColumn("embedding", encoder.encode(col("text"))))

    assert [row["embedding"] is None for row in embedded_rows] == [
        text is None for text in texts
    ]
    for row in (row for row in embedded_rows if row["text"] is not None):
        token_ids = (
            tiny_model.build_tokenizer()
            .encode(row["text"], add_special_tokens=False)
            .ids
        )
        vector_sum = tiny_model.TOKEN_VECTORS[
            token_ids + [1, 2] * max(1, len(token_ids) // 10)
        ].sum(axis=0)
        np.testing.assert_allclose(
            row["embedding"], vector_sum / np.linalg.norm(vector_sum), atol=1e-6
        )


def test_broadcast_encoder_does_not_need_model_files_on_executors(
    spark, sentence_model_dir, tmp_path
):
    for name, content in tiny_model.build_model_files().items():
        (tmp_path / name).write_bytes(content)
    bc_encoder = broadcast_encoder(spark, tmp_path.as_uri(), window_tokens=12)
    for name in tiny_model.build_model_files():
        (tmp_path / name).write_bytes(b"")
    local_encoder = SentenceEncoder(sentence_model_dir, window_tokens=12)
    texts = ["Bank to bank", "", None, "amount " * 20 + "paid " * 30]
    df = frame(spark, "text string", [{"text": text} for text in texts]).coalesce(1)

    actual, expected = (
        as_dicts(df.withColumn("embedding", encoder.encode(col("text"))))
        for encoder in (bc_encoder, local_encoder)
    )

    assert [row["embedding"] is None for row in actual] == [
        text is None for text in texts
    ]
    assert actual == expected


def test_loading_sentence_model_leaves_no_files_on_disk(sentence_model_dir, tmp_path):
    load_script = (
        "from unittest.mock import patch\n"
        "from txnscreen.operators.sentence_encoder import _LoadedModel\n"
        f"with patch('pyspark.SparkFiles.get', str): _LoadedModel({sentence_model_dir!r}, 12, 3)"
    )
    dir_overrides = dict.fromkeys(["HOME", "TMPDIR", "XDG_CACHE_HOME"], str(tmp_path))
    env = os.environ | dir_overrides | {"PYTHONPATH": os.pathsep.join(sys.path)}
    env.pop("ORT_DISABLE_TELEMETRY", None)

    subprocess.run(
        [sys.executable, "-c", load_script], env=env, check=True, timeout=120
    )

    assert list(tmp_path.iterdir()) == []
