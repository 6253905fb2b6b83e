"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import math
import random
import statistics
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_doc,
    make_docs_df,
    replace_random_words,
    collect_column_by_id,
    prose,
)
from tests.support.rows import frame, values
from txnscreen.llm.dedup import shingles, verification
from txnscreen.llm.dedup.shingles import (
    Weighting,
    common_shingles,
    assign_text_numbers,
    build_shingle_bags,
)
from txnscreen.llm.dedup.texts import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_copies,
)
from txnscreen.llm.dedup.weighted_minhash import WeightedMinHasher, weighted_jaccard
from txnscreen.scratch import materialize

UNIFORM_WEIGHTING = Weighting(5, pd.Index(np.empty(0, np.int64)), np.empty(0))


def build_reference_bags(texts, with_idf=True) -> list[dict]:
    tokenized = [text.lower().split() for text in texts]
    counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    distinct_bags = dict(zip(texts, counts)).values()
    doc_freqs = Counter(shingle for bag in distinct_bags for shingle in bag)
    weighted_doc_freqs = Counter()
    for bag in distinct_bags:
        weighted_doc_freqs.update(
            dict.fromkeys(
                bag, Fraction(1, statistics.median_low(map(doc_freqs.get, bag)))
            )
        )

    def idf(shingle):
        doc_freq = (
            max(math.floor(weighted_doc_freqs[shingle] + Fraction(1, 2)), 1)
            if with_idf
            else 1
        )
        return (1 + math.log(len(distinct_bags) / doc_freq)) / (
            1 + math.log(len(distinct_bags))
        )

    return [
        {shingle: (1 + math.log(n)) * idf(shingle) for shingle, n in bag.items()}
        for bag in counts
    ]


def reference_weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def cluster_brute_force(texts) -> list[int]:
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(
        enumerate(build_reference_bags(texts)), 2
    ):
        if (
            cluster_ids[i] != cluster_ids[j]
            and reference_weighted_jaccard(left, right) >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate_texts() -> list[str]:
    """Return edited variants, an edit chain, truncations, shared boilerplate, exact duplicates and unrelated texts."""
    original = prose("original", 200)
    boilerplate = prose("boilerplate", 150)
    chain = [prose("chain", 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], f"c{step}", 3))
    texts = [
        original,
        *(replace_random_words(original, n, 1 + n % 9) for n in range(70)),
        *(" ".join(original.split()[:length]) for length in (190, 170, 150, 125, 60)),
        *chain,
        *(f"{boilerplate} {prose(n, 5 + n)}" for n in range(40)),
        *(f"{prose(n, 200)} {boilerplate}" for n in range(100, 130)),
        *(prose(n % 30) for n in range(60)),
    ]
    return random.Random(0).sample(texts, len(texts))


def test_weighted_jaccard_matches_reference():
    texts = [
        prose(1),
        replace_random_words(prose(1), 1, 3),
        f"{prose(1)} {prose(1)}",
        "a " * 8,
        "a " * 6,
        "b",
        "",
    ]
    bags = build_reference_bags(texts, with_idf=False)
    expected = [
        [reference_weighted_jaccard(left, right) for right in bags] for left in bags
    ]
    assert np.allclose(
        weighted_jaccard(build_shingle_bags(pa.array(texts), 5), UNIFORM_WEIGHTING),
        expected,
    )


@pytest.mark.parametrize("weights", [(1, 1), (1, 2), (0.3, 1), (0.4, 3.5)])
def test_minhash_collision_rate_approximates_weighted_jaccard(weights):
    bags = build_shingle_bags(
        pa.array([prose(1, 60), replace_random_words(prose(1, 60), 1, 1)]), 5
    )
    shingle_weights = np.where(
        bags.shingles % 2 == 0, np.take(weights, bags.owners), 1.0
    )
    left, right = (
        dict(zip(bags.shingles[bags.owners == n], shingle_weights[bags.owners == n]))
        for n in (0, 1)
    )
    samples = WeightedMinHasher(bands=1000, rows=4, seed=1).samples(
        bags, shingle_weights
    )
    assert (samples[:, 0] == samples[:, 1]).mean() == pytest.approx(
        reference_weighted_jaccard(left, right), abs=0.03
    )


def test_common_shingle_counts_are_exact_and_ignore_duplicates(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "txnscreen.llm.dedup.texts.common_shingles",
        lambda *args: captured_dfs.append(common_shingles(*args)) or captured_dfs[0],
    )
    texts = [f"one two three four five {prose(n, 20)}" for n in range(30)] + [
        prose("copied")
    ] * 70
    find_near_copies(make_docs_df(spark, texts).repartition(7))
    idf = [shingle.idf for row in captured_dfs[0].collect() for shingle in row.common]
    # Texts with the same word after the common prefix share a second shingle.
    doc_freqs = [
        30,
        *(n for n in Counter(text.split()[5] for text in texts[:30]).values() if n > 1),
    ]
    expected = [
        (1 + math.log(31 / doc_freq)) / (1 + math.log(31))
        for doc_freq in doc_freqs
        for _ in range(doc_freq)
    ]
    assert sorted(idf) == pytest.approx(sorted(expected))


def test_shingle_weights_match_reference(spark):
    texts = sorted(
        {
            *make_near_duplicate_texts(),
            *(f"only two texts say this {prose(seed)}" for seed in "ab"),
        }
    )
    numbered_df = assign_text_numbers(make_docs_df(spark, texts).repartition(7), 5)
    table = (
        numbered_df.join(common_shingles(numbered_df, 5), "text_no", "left")
        .orderBy("doc_id")
        .toArrow()
    )
    for row, expected in zip(
        table.to_batches(1), build_reference_bags(texts), strict=True
    ):
        weighting = Weighting.of(5, row["common"])
        assert np.allclose(
            sorted(weighting.weights(weighting.bags(row["text"]))),
            sorted(expected.values()),
        )


@pytest.mark.parametrize("texts_per_block", [512, 6, 3])
def test_clusters_match_brute_force_for_any_block_size(spark, texts_per_block):
    texts = make_near_duplicate_texts()
    settings = NearDuplicateSettings(
        block_load=texts_per_block * verification.MIN_TEXT_LOAD
    )
    cluster_ids = collect_column_by_id(
        find_near_copies(make_docs_df(spark, texts), settings), "class_id"
    )
    assert cluster_ids == cluster_brute_force(texts)


def fading_copies(count: int) -> list[str]:
    return [
        replace_random_words(prose("original", 150), n, n % 8) for n in range(count)
    ]


def templated_pairs(count: int) -> list[str]:
    """Return templated pages that fall below the similarity threshold, each followed by a near duplicate."""
    pages = [f"{prose('template', 150)} {prose(n, 30)}" for n in range(count // 2)]
    return [text for n, page in enumerate(pages) for text in (page, f"{page} copy{n}")]


@pytest.mark.parametrize("texts_of", [fading_copies, templated_pairs])
def test_verification_scales_near_linearly_with_group_size(
    spark, monkeypatch, texts_of
):
    row_counts = []
    original_links = verification.CandidateVerifier._links
    monkeypatch.setattr(
        verification.CandidateVerifier,
        "_links",
        lambda self, df, tile: row_counts.append(df.count())
        or original_links(self, df, tile),
    )
    settings = NearDuplicateSettings(block_load=25 * verification.MIN_TEXT_LOAD)
    total_row_counts = []
    for size in (400, 1600):
        row_counts.clear()
        find_near_copies(make_docs_df(spark, texts_of(size)), settings)
        total_row_counts.append(sum(row_counts))
    assert total_row_counts[1] < 6 * total_row_counts[0]


def test_templated_page_clusters_match_brute_force(spark):
    pages = [f"{prose('template', 150)} {prose(n, 14 + n % 25)}" for n in range(50)]
    texts = [
        f"{page} copy{n}x{copy}"
        for n, page in enumerate(pages)
        for copy in range(1 + n % 3)
    ]
    settings = NearDuplicateSettings(
        bands=48, block_load=4 * verification.MIN_TEXT_LOAD
    )
    cluster_ids = collect_column_by_id(
        find_near_copies(make_docs_df(spark, texts), settings), "class_id"
    )
    assert cluster_ids == cluster_brute_force(texts) and 1 < len(
        set(cluster_ids)
    ) < len(pages)


def test_near_duplicates_covering_a_third_of_corpus_form_one_cluster(spark):
    original = prose("original", 150)
    near_duplicates = [
        original,
        *(replace_random_words(original, n, 2) for n in range(299)),
    ]
    docs = make_docs_df(spark, [*near_duplicates, *map(prose, range(600))])
    cluster_ids = collect_column_by_id(find_near_copies(docs), "class_id")
    assert cluster_ids == [0] * 300 + list(range(300, 900))


@pytest.mark.parametrize(("holders", "unrelated"), [(200, 0), (200, 20_100), (50, 0)])
def test_shared_boilerplate_causes_no_false_positives(spark, holders, unrelated):
    boilerplate = prose("boilerplate", 100)
    short_texts = [f"{boilerplate} {prose(seed, 10)}" for seed in "ab"]
    assert reference_weighted_jaccard(*build_reference_bags(short_texts)) >= 0.8
    texts = [*short_texts, *(f"{boilerplate} {prose(n)}" for n in range(holders))]
    texts += [f"unrelated {n}" for n in range(unrelated)]
    cluster_ids = collect_column_by_id(
        find_near_copies(make_docs_df(spark, texts)), "class_id"
    )
    assert cluster_ids == list(range(len(texts)))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    settings = replace(NearDuplicateSettings(), bands=60)
    assert collect_column_by_id(
        find_near_copies(make_docs_df(spark, texts), settings), "class_id"
    ) == [0, 0, 2]


def test_dedup_keeps_same_row_regardless_of_partitioning(spark):
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [make_doc(None, "one text", source=f"s{n % 5}") for n in range(600)],
    )
    sources = [
        values(
            drop_near_duplicates(materialize(docs.repartition(n_partitions))), "source"
        )
        for n_partitions in (1, 9)
    ]
    assert len(sources[0]) == 1 and sources[0] == sources[1]


def test_handles_nulls_empty_texts_and_duplicate_rows(spark):
    text, long_text = prose(1), prose(2, 400_000)
    rows = [(5, text), (5, text), (None, text.upper()), (5, "other")]
    rows += (6, None), (7, None), (8, ""), (9, " \n")
    rows += (
        (10, long_text),
        (11, replace_random_words(long_text, 1, 50)),
        (None, "twice"),
        (None, "twice"),
    )
    docs = frame(spark, DOCUMENTS_SCHEMA, [make_doc(*row) for row in rows])
    assert values(
        find_near_copies(docs), "doc_id", "class_id", "class_size", "kept"
    ) == [
        (5, 5, 1, True),
        (5, 5, 3, False),
        (5, 5, 3, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (None, 5, 3, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        docs.columns,
        [5, 5, 6, 7, 8, 10, None],
    )


def test_hot_shingle_is_spread_across_partitions_without_changing_weights(
    spark, monkeypatch
):
    footer = prose("footer", 5)
    texts = [
        f"{prose(n, 30 if n % 4 else 0)} {prose(n % 7, n % 3)} {footer}"
        for n in range(200)
    ]
    numbered_df = assign_text_numbers(make_docs_df(spark, set(texts)).select("text"), 5)

    def collect_weights() -> list[tuple]:
        exploded_df = common_shingles(numbered_df, 5).selectExpr(
            "text_no", "inline(common)"
        )
        return values(exploded_df, "text_no", "shingle", "idf")

    expected = collect_weights()
    monkeypatch.setattr(shingles, "HOT_FROM_HOLDERS", 50)
    assert collect_weights() == expected != []

    hot_shingles = shingles._find_hot_shingles(numbered_df, 5)
    batch = pa.record_batch({"text_no": range(90), "text": [footer] * 90})
    (partitioned,) = shingles._partition_shingle_keys(5, 9, hot_shingles, [batch])
    assert [len(keys) for keys in partitioned["keys"].to_pylist()] == [8 * 10] * 9
