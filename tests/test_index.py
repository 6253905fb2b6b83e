"""Test index segments and shards against brute-force search, using synthetic vectors and text."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support.rows import as_dicts, frame, values
from txnscreen.filesystem import HadoopFolder
from txnscreen.index import segments, shards
from txnscreen.index.segments import EntryIndex
from txnscreen.index.words import WordPostings
from txnscreen.operators.encoders import WORD_COUNT_ENCODER
from txnscreen.operators.nearest import TiledEntries
from txnscreen.operators.vectors import PRECOMPUTED_ENCODER, PrecomputedEncoder
from txnscreen.scratch import scratch_scope

NUM_TOPICS = 12


def clustered_vectors(count: int, seed: int) -> list[list[float]]:
    """Generate vectors on a coarse grid around a few centroids, so that many similarities tie."""
    noise = np.random.default_rng(seed).integers(-1, 2, (count, NUM_TOPICS)) / 16
    return (np.eye(NUM_TOPICS)[np.arange(count) % NUM_TOPICS] + noise).tolist()


def clustered_texts(count: int, seed: int) -> list[str]:
    """Generate texts with two shared words followed by topic-specific words."""
    rng = random.Random(seed)
    topic_words = [
        [f"t{n % NUM_TOPICS}w{word}" for word in rng.choices(range(9), k=8)]
        for n in range(count)
    ]
    return [" ".join(["bank", "transfer", *words]) for words in topic_words]


def vector_similarity(left, right) -> float:
    return 1 - sum((x - y) ** 2 for x, y in zip(left, right)) / 2


def word_similarity(left: str, right: str) -> float:
    def dot(text_a, text_b):
        return sum(map(text_b.split().count, text_a.split()))

    return (
        dot(left, right)
        and dot(left, right) / (dot(left, left) * dot(right, right)) ** 0.5
    )


EMBEDDING_SPACES = {
    "vectors": (
        PRECOMPUTED_ENCODER,
        "array<double>",
        clustered_vectors,
        vector_similarity,
    ),
    "words": (WORD_COUNT_ENCODER, "string", clustered_texts, word_similarity),
}


class EmbeddingSpace:
    def __init__(self, spark, name: str) -> None:
        self.spark, (self.encoder, self.type, self.clustered, self.similarity) = (
            spark,
            EMBEDDING_SPACES[name],
        )

    def entries(self, records):
        """Build index entries from (id, value, visible_after) tuples."""
        df = self.table(records).withColumnRenamed("moment", "visible_after")
        value = col("value")
        embedding = (
            WORD_COUNT_ENCODER.encode(value)
            if self.encoder is WORD_COUNT_ENCODER
            else value
        )
        return df.withColumn("embedding", embedding).drop("value")

    def table(self, records):
        rows = [dict(zip(("id", "value", "moment"), row)) for row in records]
        return frame(self.spark, f"id long, value {self.type}, moment long", rows)

    def check(self, index: EntryIndex, entries, queries, k: int) -> None:
        results = index.search(self.table(queries), col("value"), k, col("moment"))
        results = {row["id"]: row for row in as_dicts(results)}
        assert len(results) == len(queries)
        for query_id, query, as_of in queries:
            visible = [
                row
                for row in entries
                if row[2] is None or as_of is not None and row[2] < as_of
            ]
            scored = [
                (-round(self.similarity(query, v), 11), n)
                for n, v, _ in visible
                if query is not None
            ]
            top_k = [
                (-round(hit["similarity"], 11), hit["id"])
                for hit in results[query_id]["neighbours"]
            ]
            assert (top_k, results[query_id]["visible_entries"]) == (
                sorted(scored)[:k],
                len(visible),
            )


@pytest.fixture(params=EMBEDDING_SPACES)
def space(request, spark):
    return EmbeddingSpace(spark, request.param)


@pytest.fixture
def visits(monkeypatch):
    """Record the `as_of` value and shard of each shard lookup."""
    recorded, plan_tiles = [], shards._plan_tiles

    def plan_tiles_spy(df):
        recorded.extend(values(df, "as_of", "shard"))
        return plan_tiles(df)

    monkeypatch.setattr(shards, "_plan_tiles", plan_tiles_spy)
    return recorded


def test_search_prunes_most_shards_of_clustered_entries_and_stays_exact(space, visits):
    entries = [(n, value, None) for n, value in enumerate(space.clustered(960, 1))]
    queries = [(n, value, None) for n, value in enumerate(space.clustered(60, 2))]

    space.check(
        EntryIndex(space.entries(entries), space.encoder, max_entries=40),
        entries,
        queries,
        k=3,
    )

    assert len(queries) <= len(visits) < 0.2 * len(queries) * 24


def test_search_skips_shards_not_yet_visible(space, visits):
    entries = [(-n, value, n) for n, value in enumerate(space.clustered(480, 3))]
    queries = [(n, value, 2 * n) for n, value in enumerate(space.clustered(60, 4))]
    index = EntryIndex(space.entries(entries), space.encoder, max_entries=30)

    space.check(index, entries, queries, k=2)

    sharded_entries = index._stored[0]._layout.entries
    min_visible_after = dict(
        sharded_entries.groupBy("shard").min("visible_after").collect()
    )
    assert all(min_visible_after[shard] < as_of for as_of, shard in visits)
    assert len({shard for _, shard in visits}) <= len(min_visible_after) / 2


def test_search_handles_skewed_entries_and_edge_case_queries(
    space, visits, monkeypatch
):
    monkeypatch.setattr(shards, "ROWS_PER_BLOCK", 8)
    hot_value, *others = space.clustered(100, 5)
    entries = [
        (n, value, [None, n % 7][n % 2])
        for n, value in enumerate([hot_value] * 100 + others)
    ]
    outlier_vectors = [[0.0] * NUM_TOPICS, [9.0] * NUM_TOPICS]
    outliers = (
        ["", "unheard of", "bank"]
        if space.encoder is WORD_COUNT_ENCODER
        else outlier_vectors
    )
    query_values = [hot_value] * 30 + outliers * 2 + [None] * 2
    queries = [
        (n, value, [None, -(2**63), 3, 2**63 - 1][n % 4])
        for n, value in enumerate(query_values)
    ]
    index = EntryIndex(space.entries(entries), space.encoder, max_entries=25)

    space.check(index, entries, queries, k=30)

    assert (
        max(values(index._stored[0]._layout.entries.groupBy("shard").count(), "count"))
        < 40
    )


def test_search_stays_exact_as_index_grows_past_task_capacity(space):
    entries = [
        (n % 13 * 1000 + n, value, n) for n, value in enumerate(space.clustered(200, 6))
    ]
    queries = [(n, value, 9 * n) for n, value in enumerate(space.clustered(30, 7))]
    index = EntryIndex(space.entries(entries[:20]), space.encoder, max_entries=30)
    for start, stop in (
        (20, 40),
        (40, 40),
        (40, 150),
        (150, 185),
        (185, 197),
        (197, 200),
    ):
        index.add(space.entries(entries[start:stop]))

    assert [[seg.size for seg in tier] for tier in (index._stored, index._held)] == [
        [150, 35],
        [12, 3],
    ]
    assert [index.since(size).size for size in (0, 149, 150, 197, 200)] == [
        200,
        200,
        50,
        3,
        0,
    ]
    space.check(index, entries, queries, k=2)


def test_frees_merged_segments_on_request_and_active_segments_on_scope_exit(
    spark, space
):
    entries = [(n, value, None) for n, value in enumerate(space.clustered(85, 9))]
    queries = [(n, value, None) for n, value in enumerate(space.clustered(12, 10))]

    def in_use(index_segments) -> list[bool]:
        scratch_spaces = [seg.space for seg in index_segments]
        return [
            bool(s.broadcasts) or HadoopFolder(spark, s.folder.path).exists()
            for s in scratch_spaces
        ]

    with scratch_scope(spark):
        index = EntryIndex(space.entries(entries[:40]), space.encoder, max_entries=30)
        index.add(space.entries(entries[40:45]))
        merged = [*index._stored, *index._held]
        index.add(space.entries(entries[45:80]))
        index.add(space.entries(entries[80:]))
        active = [*index._stored, *index._held]
        assert in_use(merged) == [True, True]

        index.free_superseded()

        assert in_use(merged + active) == [False, False, True, True]
        space.check(index, entries, queries, k=2)
    assert in_use(active) == [False, False]


def test_appending_broadcasts_each_entry_only_logarithmically_often(spark):
    with mock.patch.object(segments, "share") as mock_share:
        index = EntryIndex(
            frame(spark, "id long, embedding array<double>", []), PRECOMPUTED_ENCODER
        )
        for entry_id in range(512):
            index.add_collected(pa.table({"id": [entry_id], "embedding": [[1.0]]}))

    # Rebroadcasting all entries on every append would send each one about 256 times on average.
    assert sum(len(entries) for (_, entries), _ in mock_share.call_args_list) < 10 * 512
    assert index.size == 512 and len(index._held) <= 10


def test_prefix_filter_skips_words_common_to_all_entries(spark):
    space = EmbeddingSpace(spark, "words")
    entries = space.entries(
        (n, text, None) for n, text in enumerate(clustered_texts(120, 8))
    )
    probe = space.entries([(1, "bank transfer t0w1 t0w2 t0w3 t0w4 unknown", None)])
    probe = probe.selectExpr(
        "id AS row", "visible_after AS as_of", "0.6D AS floor", "embedding"
    )

    prefix = WordPostings(entries.withColumn("shard", col("id") % NUM_TOPICS)).prefixes(
        probe
    )

    # "bank" and "transfer" cannot reach the minimum similarity, even with the topic's most frequent word.
    assert values(prefix, "word") == ["t0w1", "t0w2", "t0w4"]


def test_nearest_skips_tiles_not_yet_visible():
    encoder = mock.Mock(wraps=PrecomputedEncoder())
    timestamps = pa.array(np.random.default_rng(0).permutation(4096))
    vectors = pa.array([[float(ts)] for ts in timestamps.to_pylist()])
    entries = TiledEntries(
        pa.table({"id": timestamps, "embedding": vectors, "visible_after": timestamps}),
        encoder,
    )

    neighbours = entries.nearest(vectors, timestamps, 1)

    assert neighbours.flatten().field("id").to_pylist() == [
        ts - 1 for ts in timestamps.to_pylist() if ts
    ]
    assert encoder.similarities.call_count == 10
