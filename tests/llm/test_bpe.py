"""Tests for the lexicon-based BPE encoder and the decoder, using the tokenizers library as the reference."""

import hashlib
import json
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_docs_df,
    collect_column_by_id,
    make_edge_case_documents,
    prose,
)
from tests.support.rows import assert_same_rows
from txnscreen.llm import queries
from txnscreen.llm.bpe import codec
from txnscreen.llm.bpe.pieces import split_pieces
from txnscreen.llm.bpe.transducer import Transducer, compile_transducer
from txnscreen.llm.bpe.vocabulary import Vocabulary, read_tokenizer_file

FRAGMENTS = [
    *"'sdtm aZ7!\n\t\x1c\x85\xa0 　é語²🙂́\0",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def build_transducer(tmp_path, lexicon) -> Transducer:
    path = tmp_path / f"lexicon-{len(lexicon)}"
    path.write_bytes(compile_transducer(lexicon))
    return Transducer(str(path))


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
def test_split_and_merge_match_reference_tokenizer(tokenizer, vocabulary, texts):
    pieces = split_pieces(pa.array(texts), vocabulary.special_ids)
    ids = codec.group_ids_by_text(pieces, vocabulary.merge(pieces.distinct))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "word",
    ["a" * 64, "a" * 65, "=" * 1001, "語é" * 90, prose(1, 3000).replace(" ", "")],
)
def test_long_word_merges_match_reference_tokenizer(tokenizer, vocabulary, word):
    assert vocabulary.merge(pa.array([word])).to_pylist() == [
        tokenizer.encode(word).ids
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(tokenizer, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_transducer_accepts_only_lexicon_words(tmp_path):
    transducer = build_transducer(
        tmp_path, {b"walk": [1], b"walked": [1, 7], b"wall": [2, 3], b"w": [9]}
    )
    accepted, ids = transducer.look_up(
        pa.array(["wal", "walked", "", "w", "walkeds", "wall", "walk", "zz"])
    )
    assert accepted.tolist() == [False, True, False, True, False, True, True, False]
    assert ids.to_pylist() == [[1, 7], [9], [2, 3], [1]]
    assert not build_transducer(tmp_path, {}).look_up(pa.array(["walk"]))[0].any()


def test_transducer_shares_suffixes(tmp_path):
    suffix_ids = {b"ed": 100, b"ing": 101}
    lexicon = {
        bytes([first_byte]) + b"alk" + suffix: [first_byte, token_id]
        for first_byte in b"btw"
        for suffix, token_id in suffix_ids.items()
    }
    # One arc per initial letter; the arcs for "alk", "ed", "ing" and end-of-word are shared.
    assert build_transducer(tmp_path, lexicon).arc_count == 3 + 3 + 2 + 3 + 1


@pytest.mark.parametrize("max_words", [0, 5, 100_000])
def test_token_ids_are_independent_of_lexicon_size(
    spark, tokenizer, vocabulary, max_words
):
    texts = [
        prose(1),
        prose(2, lang="cc"),
        "it's <|endoftext|> we'll  see\n\n",
        "<|endoftext|>",
        "",
        None,
    ]
    lexicon = codec.build_lexicon(make_docs_df(spark, texts[:4]), vocabulary, max_words)
    result_df = codec.decode(
        codec.encode(make_docs_df(spark, texts), lexicon), vocabulary
    )
    assert collect_column_by_id(result_df, "token_ids") == [
        tokenizer.encode(text or "").ids for text in texts
    ]
    assert collect_column_by_id(result_df, "decoded") == [text or "" for text in texts]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(0, None), (1, [None, 64, -5, 999_999])], "id int, token_ids array<int>"
    )
    assert collect_column_by_id(codec.decode(df, vocabulary), "decoded") == ["", "a"]


def test_vocabulary_ignores_truncation_config_and_rejects_unsupported_tokenizers(
    tmp_path,
):
    path = tmp_path / "truncating.json"
    path.write_text(
        json.dumps(read_tokenizer_file() | {"truncation": {"max_length": 1}})
    )
    assert len(Vocabulary(str(path)).merge(pa.array(["qzqzqz"]))[0]) > 1
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_query_hashes_edge_case_documents(spark, tokenizer, odd_corpus):
    def build_expected_row(row):
        ids = tokenizer.encode(row["text"] or "").ids
        return row | {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((row["text"] or "").encode()).hexdigest(),
        }

    assert_same_rows(
        queries.bpe_round_trip(spark, odd_corpus),
        map(build_expected_row, make_edge_case_documents()),
    )
