"""Tests for record file checksums, binary layout and reads."""

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_doc,
    make_docs_df,
    make_edge_case_documents,
    prose,
)
from tests.support.rows import as_dicts, frame, values
from txnscreen.llm import queries
from txnscreen.llm.records.checksums import Checksummer
from txnscreen.llm.records.files import read_index, read_records, write_records
from txnscreen.llm.records.tokenizing import CachingTokenizer

TEXTS = [*(prose(n, 5 + n) for n in range(40)), "", None, "a <|endoftext|> b"]
END_TOKEN_ID = 2
CHECKSUMMER = Checksummer()


def masked_crc_bit_by_bit(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token records")
    write_records(
        frame(
            spark, DOCUMENTS_SCHEMA, [make_doc(*row) for row in enumerate(TEXTS)][::-1]
        ),
        str(path),
        END_TOKEN_ID,
    )
    return path


def test_crc32c_matches_standard_check_value():
    assert CHECKSUMMER.plain([b"123456789", b""]).tolist() == [0xE3069283, 0]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=300), min_size=1, max_size=6))
def test_masked_checksums_match_bitwise_reference(payloads):
    assert CHECKSUMMER.masked(payloads).tolist() == list(
        map(masked_crc_bit_by_bit, payloads)
    )


def test_cache_eviction_does_not_change_token_ids(tokenizer):
    caching_tokenizer = CachingTokenizer(tokenizer, capacity=10)
    for text in filter(None, TEXTS):
        assert caching_tokenizer.encode(pa.array([text, ""])).to_pylist() == [
            tokenizer.encode(text).ids,
            [],
        ]


def test_shards_can_be_read_sequentially_without_index(folder, tokenizer):
    shards = sorted((folder / "shards").iterdir())
    sequences = []
    data = b"".join(shard.read_bytes() for shard in shards)
    while data:
        length, length_crc = struct.unpack_from("<QI", data)
        payload, payload_crc = struct.unpack_from(f"<{length}sI", data, 12)
        assert (length_crc, payload_crc) == (
            masked_crc_bit_by_bit(data[:8]),
            masked_crc_bit_by_bit(payload),
        )
        sequences.append(list(struct.unpack(f"<{length // 2}H", payload)))
        data = data[16 + length :]
    assert len(shards) == 3
    assert sequences == [
        [*tokenizer.encode(text or "").ids, END_TOKEN_ID] for text in TEXTS
    ]


def test_shuffled_reads_are_deterministic_per_seed_and_return_all_records(
    spark, folder
):
    def read_rows(seed):
        return as_dicts(read_records(read_index(spark, str(folder)), str(folder), seed))

    ordered, shuffled = read_rows(None), read_rows(1)
    assert [row["doc_id"] for row in ordered] == list(range(len(TEXTS)))
    assert shuffled == read_rows(1) != read_rows(2) != ordered
    assert sorted(shuffled, key=lambda row: row["doc_id"]) == ordered


def test_index_supports_random_access(spark, folder, tokenizer):
    selected_df = read_records(
        read_index(spark, str(folder)).filter("doc_id IN (1, 12)"), str(folder)
    )
    expected = [
        (doc_id, [*tokenizer.encode(TEXTS[doc_id]).ids, END_TOKEN_ID])
        for doc_id in (1, 12)
    ]
    assert values(selected_df, "doc_id", "token_ids") == expected


@pytest.mark.parametrize("position", [0, 9, 13, -1])
def test_corrupt_record_raises_error(spark, tmp_path, position):
    index_df = write_records(
        make_docs_df(spark, ["some words"]), str(tmp_path), END_TOKEN_ID
    )
    (shard,) = (tmp_path / "shards").iterdir()
    # Flip one bit to simulate corruption.
    corrupted = bytearray(shard.read_bytes())
    corrupted[position] ^= 1
    shard.write_bytes(corrupted)
    with pytest.raises(Exception, match="is damaged"):
        read_records(index_df, str(tmp_path)).collect()


def test_large_token_ids_use_four_bytes_and_overwrite_is_rejected(spark, tmp_path):
    index_df = write_records(make_docs_df(spark, ["a"]), str(tmp_path), 70_000)
    assert values(read_records(index_df, str(tmp_path)), "id_bytes", "token_ids") == [
        (4, [64, 70_000])
    ]
    with pytest.raises(FileExistsError):
        write_records(make_docs_df(spark, ["b"]), str(tmp_path), END_TOKEN_ID)


def test_query_returns_one_record_per_edge_case_document(spark, tokenizer, odd_corpus):
    def add_token_count_and_crc(row):
        ids = [*tokenizer.encode(row["text"] or "").ids, END_TOKEN_ID]
        return row | {
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        }

    rows = sorted(
        as_dicts(queries.token_records(spark, odd_corpus)), key=lambda row: row["start"]
    )
    columns = "doc_id", "n_tokens", "ids_crc32"
    assert values(rows, *columns) == values(
        map(add_token_count_and_crc, make_edge_case_documents()), *columns
    )
    assert [row["doc_id"] for row in rows] == [None, None, *values(rows, "doc_id")[:-2]]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows),
    ][:-1]
