"""Represent texts as bags of word shingles with TF-IDF weights.

A shingle's weight is (1 + ln tf) * idf, where idf is (1 + ln(N / df)) / (1 + ln N) for N distinct texts. A
shingle unique to one text has an idf of 1, and boilerplate is down-weighted. All shingles are counted, and
idf values are attached to each text, so no task needs the full idf table.

Like exact duplicates, a group of near duplicates counts about once: a text adds 1 / m to the df of its
shingles, where m is the largest number such that over half of its shingles each occur in at least m texts.
The sum is rounded to an integer. Otherwise a large cluster would down-weight its shared shingles and split.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    nvl,
    size,
    struct,
)

from txnscreen.llm import frames
from txnscreen.llm.text.batches import (
    map_column,
    iter_text_slices,
    with_computed_columns,
)
from txnscreen.llm.text.words import (
    as_lists,
    split_bytes,
    expand_ranges,
    hash_ngrams,
    hash_words,
    counts_to_offsets,
    counts_to_group_ids,
    split_on_whitespace,
    get_bytes_and_offsets,
)
from txnscreen.operators.partitioning import hash_bucket
from txnscreen.scratch import materialize
from txnscreen.session import configured

# Approximate document frequency at which a shingle is salted across all partitions. Does not affect results.
HOT_FROM_HOLDERS = 10_000

_HOT_SAMPLE_DOC_FREQ = 25
_MAX_HOT_SHINGLES = 500_000
# A 64-bit key packs a shingle hash with the index of its text within a batch or a run of text numbers.
_SHINGLE_BITS = 48
_RUN_BITS = 15
_SHINGLES_PER_PARTITION = 500_000
_ROWS_PER_BATCH = 100_000
# Ensures that sums ending in exactly .5 round up regardless of summation order.
_ROUNDING_TOLERANCE = 1e-6
# The shingle shuffle files are larger than the corpus and would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Bags:
    """The distinct `shingles` and their `counts` for a batch of texts, delimited per text by `offsets`."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return counts_to_group_ids(np.diff(self.offsets))

    def between(self, first: int, stop: int) -> "Bags":
        """Return the bags of the texts in the index range [`first`, `stop`)."""
        offsets = self.offsets[first : stop + 1]
        span = slice(offsets[0], offsets[-1])
        return Bags(self.shingles[span], self.counts[span], offsets - offsets[0])


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count shingles of `width` lowercased words per text. Shorter or empty texts produce a single shingle."""
    words = split_on_whitespace(texts)
    hashes = hash_words(pc.utf8_lower(words.distinct))[words.codes]
    lengths = np.maximum(words.counts, width)
    padded = np.insert(hashes, np.repeat(words.offsets[1:], lengths - words.counts), 0)
    shingles_per_text = lengths - width + 1
    shingles = hash_ngrams(padded, width)[
        expand_ranges(counts_to_offsets(lengths)[:-1], shingles_per_text)
    ]

    text_keys = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_SHINGLE_BITS)
    keys = np.repeat(text_keys[:-1], shingles_per_text) | shingles >> np.uint64(
        64 - _SHINGLE_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    return Bags(
        keys.view(np.int64) & (1 << _SHINGLE_BITS) - 1,
        counts,
        np.searchsorted(keys, text_keys),
    )


def term_weight(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency 1 + ln(count), or 0 where the count is 0."""
    return np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0)


@dataclass(frozen=True)
class Weighting:
    """TF-IDF weighting for shingles of `width` words. Shingles not in `common` have an idf of 1."""

    width: int
    common: pd.Index
    common_idf: np.ndarray

    @classmethod
    def of(cls, width: int, common: pa.ListArray) -> "Weighting":
        """Build a weighting from per-text lists of `common` (shingle, idf) entries."""
        shingles, idf = (column.to_numpy() for column in common.flatten().flatten())
        is_first = ~pd.Index(shingles).duplicated()
        return cls(width, pd.Index(shingles[is_first]), idf[is_first])

    def bags(self, texts: pa.Array) -> Bags:
        return build_shingle_bags(texts, self.width)

    def idf(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.common.get_indexer(shingles)
        values = np.ones(len(shingles))
        values[positions >= 0] = self.common_idf[positions[positions >= 0]]
        return values

    def weights(self, bags: Bags) -> np.ndarray:
        return term_weight(bags.counts) * self.idf(bags.shingles)


def assign_text_numbers(texts: DataFrame, width: int) -> DataFrame:
    """Materialize already deduplicated `texts` with a unique `text_no` and a distinct `shingles` count."""

    def count_shingles(part: pa.Array) -> dict:
        return {"shingles": np.diff(build_shingle_bags(part, width).offsets)}

    texts_with_counts = with_computed_columns(texts, "shingles long", count_shingles)
    return materialize(
        texts_with_counts.withColumn("text_no", monotonically_increasing_id())
    )


def common_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return a `common` list of (`shingle`, `idf`) with df >= 2 per `text_no`, omitting texts with none.

    Args:
        texts: The output of `assign_text_numbers`.
    """
    num_texts, num_shingles = texts.agg(count("*"), F.sum("shingles")).first()
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    parts = max(
        shuffle_partitions, math.ceil((num_shingles or 0) / _SHINGLES_PER_PARTITION)
    )
    hot = (
        _find_hot_shingles(texts, width)
        if num_texts >= HOT_FROM_HOLDERS
        else pd.Index([], np.int64)
    )
    shared_by_partition = (
        texts.select("text_no", "text")
        .mapInArrow(
            partial(_partition_shingle_keys, width, parts, hot),
            "part long, run long, keys binary",
        )
        .repartition(shuffle_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            lambda part: _find_shared_shingles(part, hot),
            "text_no long, shingle long, holders long",
        )
    )
    with configured(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shared = materialize(shared_by_partition)
    if len(hot):
        hot_counts = frames.prepare_lookup_table(
            shared.filter("holders IS NULL").groupBy("shingle").count()
        )
        shared = shared.join(hot_counts, "shingle", "left").withColumn(
            "holders", nvl("holders", "count")
        )
        shared = shared.drop("count")
    doc_freq = floor(F.sum(1 / nvl("copies", lit(1))) + 0.5 + _ROUNDING_TOLERANCE)
    idf = frames.prepare_lookup_table(
        shared.join(
            frames.prepare_lookup_table(_estimate_duplicate_counts(shared, texts)),
            "text_no",
            "left",
        )
        .groupBy("shingle")
        .agg(doc_freq.alias("df"))
        .filter("df > 1")
        .select(
            "shingle",
            ((1 + ln(num_texts / col("df"))) / (1 + math.log(num_texts or 1))).alias(
                "idf"
            ),
        )
    )
    common_agg = collect_list(struct("shingle", "idf")).alias("common")
    common_by_text = materialize(
        shared.join(idf, "shingle").groupBy("text_no").agg(common_agg)
    )
    num_entries = common_by_text.agg(F.sum(size("common"))).first()[0] or 0
    return (
        broadcast(common_by_text)
        if num_entries <= frames.MAX_BROADCAST_KEYS
        else common_by_text.hint("merge")
    )


def _find_hot_shingles(texts: DataFrame, width: int) -> pd.Index:
    """Find the shingles with the highest document frequency in a sample. Affects partitioning only, not counts."""

    def extract_shingles(part: pa.Array) -> pa.Array:
        bags = build_shingle_bags(part, width)
        return as_lists(bags.offsets, bags.shingles)

    sample = texts.filter(
        hash_bucket(HOT_FROM_HOLDERS // _HOT_SAMPLE_DOC_FREQ, "text_no") == 0
    )
    exploded = sample.select(
        explode(map_column(col("text"), "array<long>", extract_shingles)).alias(
            "shingle"
        )
    )
    frequent = (
        exploded.groupBy("shingle").count().filter(col("count") >= _HOT_SAMPLE_DOC_FREQ)
    )
    return pd.Index(
        frequent.orderBy(desc("count")).limit(_MAX_HOT_SHINGLES).toArrow()[0].to_numpy()
    )


def _estimate_duplicate_counts(
    shared_shingles: DataFrame, texts: DataFrame
) -> DataFrame:
    """Estimate `copies` for mostly shared texts as the highest df reached by over half of their shingles."""
    doc_freq_window = Window.partitionBy("text_no").orderBy(desc("holders"))
    return (
        shared_shingles.groupBy("text_no", "holders")
        .count()
        .join(texts.select("text_no", "shingles"), "text_no")
        .withColumn("reached", F.sum("count").over(doc_freq_window))
        .filter("2 * reached > shingles")
        .groupBy("text_no")
        .agg(F.max("holders").alias("copies"))
    )


def _partition_shingle_keys(
    width: int, parts: int, hot: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack (text, shingle) pairs into 8-byte keys, grouped by partition and run of texts. Runs on executors."""
    for batch in iter_text_slices(batches):
        bags = build_shingle_bags(batch["text"], width)
        text_numbers = batch["text_no"].to_numpy()
        runs, run_indices = np.unique(text_numbers >> _RUN_BITS, return_inverse=True)
        text_indices = bags.owners
        keys = (text_numbers % (1 << _RUN_BITS) << _SHINGLE_BITS)[
            text_indices
        ] | bags.shingles
        salts = np.where(
            hot.get_indexer(bags.shingles) >= 0, (text_numbers % parts)[text_indices], 0
        )
        group_ids = (run_indices * parts)[text_indices] + (
            bags.shingles + salts
        ) % parts
        # Downcast because NumPy sorts narrow integer types in linear time.
        group_ids = group_ids.astype(np.min_scalar_type(len(runs) * parts))
        order = np.argsort(group_ids, kind="stable")
        group_ids = group_ids[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        packed = split_bytes(
            keys[order].view(np.uint8), np.append(starts, len(keys)) * keys.itemsize
        )
        run, part = np.divmod(group_ids[starts], parts)
        yield pa.record_batch(
            {"part": part, "run": runs[run], "keys": packed.cast(pa.binary())}
        )


def _find_shared_shingles(part: pa.Table, hot: pd.Index) -> pa.Table:
    """Return one row per (text, shingle) pair for shingles that are shared or `hot`. Runs on executors.

    `holders` is the document frequency, or null for hot shingles, which span multiple partitions.
    """
    data, offsets = get_bytes_and_offsets(part["keys"].combine_chunks())
    keys = data.view(np.int64)
    codes, shingles = pd.factorize(keys & (1 << _SHINGLE_BITS) - 1)
    counts = np.bincount(codes)
    is_hot = hot.get_indexer(shingles) >= 0
    shared_indices = np.flatnonzero(((counts > 1) | is_hot)[codes])
    doc_freqs = pa.array(counts, mask=is_hot).take(codes[shared_indices])
    runs = np.repeat(part["run"].to_numpy(), np.diff(offsets) // keys.itemsize)
    text_numbers = (
        runs[shared_indices] << _RUN_BITS | keys[shared_indices] >> _SHINGLE_BITS
    )
    table = pa.table(
        {
            "text_no": text_numbers,
            "shingle": shingles[codes[shared_indices]],
            "holders": doc_freqs,
        }
    )
    return pa.Table.from_batches(table.to_batches(_ROWS_PER_BATCH), table.schema)
