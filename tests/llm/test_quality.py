"""Tests for repetition counts and compression ratio bands. The low-quality texts are synthetic."""

import base64
import inspect
import math
import random
from itertools import pairwise

import zstandard

from tests.llm.corpus import (
    make_doc,
    make_docs_df,
    run_duckdb_query,
    replace_random_words,
    collect_column_by_id,
    prose,
    write_corpus,
)
from tests.support.rows import as_dicts, assert_same_rows, stored_rows, values
from txnscreen.llm import queries
from txnscreen.llm.quality import (
    PROSE_BANDS,
    REPETITION_COUNTS_SQL,
    QualityRules,
    fit_bands,
    evaluate_quality,
)


def make_random_text(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def make_template_lines(n_lines: int) -> str:
    """Return repetitive text that contains no repeated word trigrams."""
    return "\n".join(f"catalogue-entry-number {n}" for n in range(n_lines))


def test_counts_match_expected_values_and_reference_sql(spark, tmp_path):
    texts = [
        "a b c x a b c",
        "é|\n \né|\n \né|\r\n<\xa0>",
        "a a a a",
        "a a",
        "a b c",
        "",
        None,
    ]
    corpus_dir = write_corpus(tmp_path, [make_doc(*row) for row in enumerate(texts)])
    result_df = queries.compression_quality(spark, corpus_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(result_df, "doc_id", *count_columns) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 9, 5, 1, 0),
        (2, 4, 4, 0, 0, 4),
        (3, 2, 2, 0, 0, 0),
        (4, 3, 3, 0, 0, 0),
        (5, 0, 0, 0, 0, 0),
        (6, 0, 0, 0, 0, 0),
    ]
    assert not any(values(result_df, "kept"))
    assert_same_rows(run_duckdb_query(REPETITION_COUNTS_SQL, corpus_dir), result_df)


def test_quality_thresholds_are_inclusive(spark):
    words = [f"w{n}" for n in range(50)]
    word_lists = [words, words[:49], words[:25] + ["a"] * 25, words[:24] + ["a"] * 26]
    quality_df = evaluate_quality(make_docs_df(spark, map(" ".join, word_lists)))
    assert collect_column_by_id(quality_df, "base_failed") == [False, True, False, True]


def test_bands_accept_prose_of_any_length_and_reject_outliers(spark):
    expected_verdicts = {
        **{prose(n_words, n_words, "bb"): "ok" for n_words in (60, 600, 60_000)},
        inspect.getdoc(random.Random): "ok",
        make_template_lines(300): "repetitive",
        make_random_text(60): "incompressible",
        make_random_text(6_000): "incompressible",
    }
    quality_df = evaluate_quality(make_docs_df(spark, expected_verdicts))
    assert collect_column_by_id(quality_df, "band_verdict") == list(
        expected_verdicts.values()
    )
    assert (
        values(quality_df.filter("band_verdict != 'ok'"), "base_failed", "kept")
        == [(False, False)] * 3
    )


def test_detects_outlier_chunks_when_overall_ratio_is_normal(spark):
    (row,) = as_dicts(
        evaluate_quality(
            make_docs_df(spark, [make_template_lines(400) + make_random_text(250)])
        )
    )
    assert 0.3 < row["compression_ratio"] < 0.5
    assert (
        min(row["repetitive_share"], row["incompressible_share"]) > 0.4
        and not row["kept"]
    )


def test_fitted_bands_flag_padding_but_accept_other_scripts_and_rare_lengths(spark):
    typical_texts = [prose(n, 500 + n, "bb") for n in range(300)]
    padded_text = " |#| ".join(prose("padded", 400, "bb").split())
    docs = make_docs_df(
        spark,
        [
            padded_text,
            prose("script", 500, "cc"),
            prose("long", 40_000, "bb"),
            *typical_texts,
        ],
    )
    assert set(collect_column_by_id(evaluate_quality(docs), "band_verdict")) == {"ok"}
    assert (
        collect_column_by_id(evaluate_quality(docs, fit_bands(docs)), "band_verdict")
        == ["repetitive"] + ["ok"] * 302
    )


def test_large_duplicate_cluster_does_not_skew_fitted_bands(spark):
    dense_text = f"{prose('dense', 430, 'bb')} {make_random_text(25)}"
    duplicates = [dense_text] * 500 + [
        replace_random_words(dense_text, n, 1) for n in range(500)
    ]
    docs = make_docs_df(
        spark, [*(prose(n, 550, "bb") for n in range(100)), *duplicates]
    )
    rules = fit_bands(docs)
    assert set(collect_column_by_id(evaluate_quality(docs, rules), "band_verdict")) == {
        "ok"
    }
    assert fit_bands(docs.repartition(7)) == rules != QualityRules()


def test_fit_bands_returns_defaults_for_null_empty_and_highly_repetitive_texts(spark):
    assert fit_bands(make_docs_df(spark, [None, "", "a " * 500])) == QualityRules()


def test_bands_accept_documents_labeled_high_quality(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in stored_rows(sample_dir, "labels")
        if row["quality"] == 1
    }
    rows = as_dicts(
        queries.compression_quality(spark, sample_dir).filter("NOT base_failed")
    )
    kept_flags = [row["kept"] for row in rows if row["doc_id"] in high_quality_ids]
    assert sum(kept_flags) > 0.99 * len(kept_flags) > 200


def classify_compression_ratio(data: bytes) -> str:
    """Classify the compression ratio of `data`. Its length must be within the range covered by PROSE_BANDS."""
    lower_band, upper_band = next(
        pair for pair in pairwise(PROSE_BANDS) if len(data) <= pair[1][0]
    )
    fraction = math.log(len(data) / lower_band[0]) / math.log(
        upper_band[0] / lower_band[0]
    )
    min_ratio, max_ratio = (
        lower_band[i] + fraction * (upper_band[i] - lower_band[i]) for i in (1, 2)
    )
    ratio = len(zstandard.compress(data, 3)) / len(data)
    return (
        "repetitive"
        if ratio < min_ratio
        else "incompressible" if ratio > max_ratio else "ok"
    )


def verdict_by_hand(text: str) -> str:
    data = remaining = text.encode()
    bytes_by_verdict = {"repetitive": 0, "incompressible": 0, "ok": 0}
    while remaining:
        chunk_size = 1024 if len(remaining) >= 2048 else len(remaining)
        bytes_by_verdict[
            classify_compression_ratio(remaining[:chunk_size])
        ] += chunk_size
        remaining = remaining[chunk_size:]
    if classify_compression_ratio(data) != "ok" or bytes_by_verdict.pop(
        "ok"
    ) >= 0.65 * len(data):
        return classify_compression_ratio(data)
    return max(bytes_by_verdict, key=bytes_by_verdict.get)


def test_band_verdicts_match_reference(spark):
    rng = random.Random(5)
    sizes = [
        [rng.choice([0, rng.randrange(limit)]) for limit in (9000, 2000, 900)]
        for _ in range(90)
    ]
    texts = [
        f"{prose(n, 20 + n)} {make_template_lines(n_lines)} {make_random_text(n_random)}"
        for n, n_lines, n_random in sizes
    ]
    expected = [*map(verdict_by_hand, texts)]
    assert all(
        expected.count(verdict) > 9
        for verdict in ("ok", "repetitive", "incompressible")
    )
    assert (
        collect_column_by_id(
            evaluate_quality(make_docs_df(spark, texts)), "band_verdict"
        )
        == expected
    )
