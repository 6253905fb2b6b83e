"""Build the inverted index.

Each task indexes its own documents into size-bounded segments, so indexing needs no shuffle and the posting
list of a frequent term stays distributed. The index is a plain table with two row types:

- The header row of a `segment` has a null `term` and lists its `doc_ids` with their `lengths` in terms.
- Each `term` row has `df` packed `postings`: a document's position in the header and its term frequency.

Write the index to durable storage to keep it. The union of two indexes is the index of their combined
documents.
"""

import secrets
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from txnscreen.llm.text.batches import (
    prepare_for_python_udf,
    iter_text_slices,
    sanitized_text,
)
from txnscreen.llm.text.words import (
    TokenizedTexts,
    as_lists,
    split_bytes,
    counts_to_offsets,
    split_words,
)
from txnscreen.scratch import materialize

POSTING_DTYPE = np.dtype([("place", "<u2"), ("tf", "<u4")])
POSTINGS_PER_SEGMENT = 1_500_000

_DOCUMENTS_PER_SEGMENT = 1 << 16
# A prime larger than any partition ID, so segments distribute evenly across any number of shards.
_SEGMENT_ID_STRIDE = 2**31 - 1
_ROWS_PER_BATCH = 50_000
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "df": pa.int64(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into runs of alphanumeric or non-ASCII characters, lowercasing only A to Z."""
    return split_words(
        pc.ascii_lower(texts), lambda char: char.isalnum() or not char.isascii()
    )


def build_index(
    docs: DataFrame, postings_per_segment: int = POSTINGS_PER_SEGMENT
) -> DataFrame:
    """Build a materialized inverted index of each full `text` by `doc_id`. Other columns are ignored.

    Null texts and texts without terms are skipped. Every other row is indexed, including duplicates and rows
    with a null ID. `postings_per_segment` limits task memory and does not affect search results.
    """
    prepared_docs = prepare_for_python_udf(
        docs.select(col("doc_id").cast("long"), sanitized_text())
    )
    write_segments = partial(
        _write_segments, secrets.randbits(62), postings_per_segment
    )
    return materialize(
        prepared_docs.mapInArrow(write_segments, from_arrow_schema(_INDEX_SCHEMA))
    )


class _TermCounts(NamedTuple):
    """Term frequencies for one slice: `terms[codes[i]]` occurs `counts[i]` times in document `places[i]`."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def _count_terms(rows: pa.RecordBatch) -> _TermCounts:
    tokens = split_terms(rows["text"])
    has_terms = tokens.counts > 0
    doc_indices = (np.cumsum(has_terms) - 1)[tokens.owners]
    term_doc_keys, counts = np.unique(
        tokens.codes.astype(np.int64) * len(rows) + doc_indices, return_counts=True
    )
    int32_columns = (
        column.astype(np.int32)
        for column in (*np.divmod(term_doc_keys, len(rows)), counts)
    )
    return _TermCounts(
        rows["doc_id"].filter(has_terms),
        tokens.counts[has_terms],
        tokens.distinct,
        *int32_columns,
    )


def _write_segments(
    base: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the index rows for one partition, with segment IDs offset by `base`. Runs on executors."""
    first_segment_id = base + TaskContext.get().partitionId()
    for i, slices in enumerate(
        _group_into_segments(map(_count_terms, iter_text_slices(batches)), size)
    ):
        yield from _build_segment_batches(
            first_segment_id + i * _SEGMENT_ID_STRIDE, slices
        )


def _group_into_segments(
    slices: Iterable[_TermCounts], size: int
) -> Iterator[list[_TermCounts]]:
    """Group consecutive slices into segments, up to the document and posting limits."""
    buffer, num_docs, num_postings = [], 0, 0
    for term_counts in slices:
        num_docs = num_docs + len(term_counts.lengths)
        num_postings = num_postings + len(term_counts.counts)
        if buffer and (num_docs > _DOCUMENTS_PER_SEGMENT or num_postings > size):
            yield buffer
            buffer = []
            num_docs = len(term_counts.lengths)
            num_postings = len(term_counts.counts)
        if len(term_counts.counts):
            buffer.append(term_counts)
    if buffer:
        yield buffer


def _build_segment_batches(
    segment_id: int, slices: list[_TermCounts]
) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths, terms, codes, doc_indices, counts = zip(*slices)
    vocabulary = pa.concat_arrays(terms).dictionary_encode()
    code_offsets, doc_offsets = (
        counts_to_offsets([len(array) for array in arrays])
        for arrays in (terms, lengths)
    )
    codes = vocabulary.indices.to_numpy()[
        np.concatenate([*map(np.add, codes, code_offsets)])
    ]

    postings = np.empty(len(codes), POSTING_DTYPE)
    postings["place"] = np.concatenate([*map(np.add, doc_indices, doc_offsets)])
    postings["tf"] = np.concatenate(counts)
    doc_freqs = np.bincount(codes)
    sorted_bytes = postings[np.argsort(codes, kind="stable")].view(np.uint8)
    packed_postings = split_bytes(
        sorted_bytes, counts_to_offsets(doc_freqs) * POSTING_DTYPE.itemsize
    )

    as_single_list = partial(as_lists, doc_offsets[[0, -1]])
    header = as_single_list(pa.concat_arrays(doc_ids)), as_single_list(
        np.concatenate(lengths)
    )
    yield from _to_index_batches(segment_id, pa.table(header, ["doc_ids", "lengths"]))
    yield from _to_index_batches(
        segment_id,
        pa.table(
            {
                "term": vocabulary.dictionary,
                "df": doc_freqs,
                "postings": packed_postings,
            }
        ),
    )


def _to_index_batches(segment_id: int, rows: pa.Table) -> list[pa.RecordBatch]:
    input_columns = {
        "segment": np.full(len(rows), segment_id),
        **dict(zip(rows.column_names, rows.columns)),
    }
    output_columns = {
        field.name: input_columns.get(field.name, pa.nulls(len(rows), field.type))
        for field in _INDEX_SCHEMA
    }
    return pa.table(output_columns).cast(_INDEX_SCHEMA).to_batches(_ROWS_PER_BATCH)
