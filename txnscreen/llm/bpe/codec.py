"""Encode a corpus to token ids and decode it, with the same results as the tokenizers library.

Spark counts the pieces (pre-tokens) in the corpus, and the most frequent are compiled into a transducer that
is memory-mapped once per machine. Tasks look those pieces up and run BPE merges only on the rest. The lexicon
affects only performance: every lexicon produces the same ids for a given text.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnscreen.llm.bpe.pieces import split_pieces
from txnscreen.llm.bpe.transducer import Transducer, compile_transducer
from txnscreen.llm.bpe.vocabulary import Vocabulary, interleave
from txnscreen.llm.frames import keep_most_frequent
from txnscreen.llm.text.batches import (
    prepare_for_python_udf,
    map_column,
    iter_text_slices,
    sanitized_text,
    with_computed_columns,
)
from txnscreen.llm.text.words import TokenizedTexts, as_lists
from txnscreen.scratch import scratch_scope, create_session_folder

DEFAULT_LEXICON_SIZE = 100_000
MAX_LEXICON_WORD_BYTES = 48
_PIECES_PER_FLUSH = 500_000


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary and the `SparkFiles` name that executors use to load its compiled transducer."""

    vocabulary: Vocabulary
    file_name: str

    @classmethod
    def publish(
        cls, spark: SparkSession, vocabulary: Vocabulary, transducer: bytes
    ) -> "Lexicon":
        """Write a compiled transducer to the shared folder and distribute it to current and future executors."""
        folder = create_session_folder(spark)
        file_name = f"lexicon-{uuid.uuid4().hex}.fst"
        folder.write(file_name, transducer)
        spark.sparkContext.addFile(f"{folder.uri}/{file_name}")
        return cls(vocabulary, file_name)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = split_pieces(texts, self.vocabulary.special_ids)
        in_lexicon, lexicon_ids = Transducer(SparkFiles.get(self.file_name)).look_up(
            pieces.distinct
        )
        merged_ids = self.vocabulary.merge(pieces.distinct.filter(~in_lexicon))
        return group_ids_by_text(
            pieces, interleave(merged_ids, lexicon_ids, in_lexicon)
        )


def group_ids_by_text(pieces: TokenizedTexts, piece_ids: pa.ListArray) -> pa.ListArray:
    """Assemble each text's token ids from the ids of the distinct pieces."""
    ordered_ids = piece_ids.take(pieces.codes)
    return as_lists(ordered_ids.offsets.to_numpy()[pieces.offsets], ordered_ids.values)


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = DEFAULT_LEXICON_SIZE
) -> Lexicon:
    """Compile a lexicon from up to `max_words` of the most frequent pieces, excluding any that occur only once."""
    spark = docs.sparkSession
    counts = (
        prepare_for_python_udf(docs.select(sanitized_text()))
        .mapInArrow(
            partial(_count_pieces, list(vocabulary.special_ids)),
            "piece string, count long",
        )
        .groupBy("piece")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_scope(spark):
        words = (
            keep_most_frequent(counts.filter("count > 1"), max_words)
            .toArrow()["piece"]
            .combine_chunks()
        )
    entries = zip(
        words.cast(pa.binary()).to_pylist(), vocabulary.merge(words).to_pylist()
    )
    return Lexicon.publish(spark, vocabulary, compile_transducer(dict(entries)))


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `token_ids`, the encoding of `text`, without truncating long texts or words.

    Null or empty text produces no ids. Special tokens are not added, but any present in the text are encoded.
    Duplicate rows are preserved, and an existing `token_ids` column is overwritten.
    """
    return prepare_for_python_udf(docs).withColumn(
        "token_ids", map_column(sanitized_text(), "array<int>", lexicon.encode)
    )


def encode_verified(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Like `encode`, but also add `round_trips`: whether the ids decode back to the text."""

    def encode_and_verify(texts: pa.Array) -> dict:
        ids = lexicon.encode(texts)
        return {
            "token_ids": ids,
            "round_trips": pc.equal(lexicon.vocabulary.decode(ids), texts),
        }

    return with_computed_columns(
        prepare_for_python_udf(docs),
        "token_ids array<int>, round_trips boolean",
        encode_and_verify,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the text decoded from `token_ids`, including special tokens.

    Null sequences, null ids and unknown ids produce no text. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return df.withColumn(
        "decoded", map_column(col("token_ids"), "string", vocabulary.decode)
    )


def _count_pieces(
    special_tokens: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate piece counts within a partition, flushing partial counts to bound memory use."""
    partial_counts = pa.record_batch(
        {"piece": pa.array([], pa.string()), "count": np.empty(0, np.int64)}
    )
    for text_slice in iter_text_slices(batches):
        pieces = split_pieces(text_slice["text"], special_tokens)
        columns = [pieces.distinct.cast(pa.string()), np.bincount(pieces.codes)]
        slice_counts = pa.record_batch(columns, partial_counts.schema)
        eligible_counts = slice_counts.filter(
            pc.less_equal(pc.binary_length(pieces.distinct), MAX_LEXICON_WORD_BYTES)
        )
        combined = pa.concat_batches([partial_counts, eligible_counts])
        dict_encoded = combined["piece"].dictionary_encode()
        sums = np.bincount(
            dict_encoded.indices.to_numpy(), combined["count"].to_numpy()
        ).astype(np.int64)
        partial_counts = pa.record_batch(
            [dict_encoded.dictionary, sums], partial_counts.schema
        )
        if len(partial_counts) > _PIECES_PER_FLUSH:
            yield partial_counts
            partial_counts = partial_counts.slice(0, 0)
    yield partial_counts
