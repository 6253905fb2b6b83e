"""Tests for language identification: backoff order and accuracy on held-out documents."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_doc,
    make_docs_df,
    collect_column_by_id,
    make_edge_case_documents,
    prose,
    write_corpus,
)
from tests.support.rows import as_dicts, frame, stored_rows, values
from txnscreen.llm import language, queries
from txnscreen.llm.language import identify_languages, train_language_model


def predict_languages(spark, examples, texts, **train_kwargs):
    model = train_language_model(
        frame(spark, DOCUMENTS_SCHEMA, examples), **train_kwargs
    )
    predictions_df = identify_languages(make_docs_df(spark, texts), model)
    return [row[1:] for row in values(predictions_df, "doc_id", "lang_pred", "score")]


def is_held_out(doc_id) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_backoff_prefers_known_words_then_longer_ngrams(spark):
    examples = [
        make_doc(1, "kakaka kakakaka " * 20 + "zzz " * 50),
        make_doc(2, "kaka mozzo" + " lulu" * 50, "bb"),
    ]
    # "kaka" is a known bb word, though its n-grams are typical of aa. " mozz" takes precedence over aa's unigram z.
    predictions = predict_languages(
        spark, examples, ["KAKA", "kakakakaka", "mozzzzzzzzz", "qzq"]
    )
    assert [lang for lang, _ in predictions] == ["bb", "aa", "bb", "aa"]


def char_ngrams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return (
        [padded[start : start + size] for start in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def predict_languages_reference(
    examples: dict[str, str], texts: list[str]
) -> list[tuple[str, float]]:
    words_per_language = [text.split() for text in examples.values()]
    backoff_levels = {
        size: [
            Counter(ngram for word in words for ngram in char_ngrams(word, size))
            for words in words_per_language
        ]
        for size in (0, 5, 4, 3, 2, 1)
    }
    totals = {
        size: [counts.total() for counts in level]
        for size, level in backoff_levels.items()
    }

    def compute_log_frequencies(word: str) -> list[float]:
        for size, level in backoff_levels.items():
            if known_ngrams := [
                ngram
                for ngram in char_ngrams(word, size)
                if any(ngram in counts for counts in level)
            ]:
                return [
                    sum(
                        math.log(max(counts[ngram] / total, 1e-7))
                        for ngram in known_ngrams
                    )
                    / len(known_ngrams)
                    for counts, total in zip(level, totals[size])
                ]
        return [0.0] * len(examples)

    predictions = []
    for words in (text.lower().split() for text in texts):
        scores = [*map(sum, zip(*map(compute_log_frequencies, words)))]
        normalizer = sum(
            math.exp((score - max(scores)) / math.sqrt(len(words))) for score in scores
        )
        predictions.append(
            (
                [*examples][scores.index(max(scores))],
                pytest.approx(1 / normalizer, abs=1e-5),
            )
        )
    return predictions


@pytest.mark.parametrize("rows_in_task", [10**7, 0], ids=["held", "joined"])
def test_predictions_match_reference_on_large_vocabulary(
    spark, monkeypatch, rows_in_task
):
    def encode_as_words(numbers) -> str:
        return " ".join(map(str, numbers)).translate(
            str.maketrans("0123456789", "abcdefghij")
        )

    monkeypatch.setattr(language, "MAX_ROWS_IN_TASK", rows_in_task)
    # The languages share the same n-grams, so only their tens of thousands of rare words distinguish them.
    examples = {
        "aa": encode_as_words(range(0, 60_000, 2)),
        "bb": encode_as_words(range(0, 70_000, 3)),
    }
    texts = [
        encode_as_words([n, 7 * n, 7 * n][: 1 + n % 3]) for n in range(1, 99_000, 997)
    ] + ["Zaz zb", "語"]
    rows = [
        make_doc(doc_id, text, lang)
        for doc_id, (lang, text) in enumerate(examples.items())
    ]

    predictions = predict_languages(spark, rows, [*texts, texts[0], None, "12"])

    assert (
        predictions
        == predict_languages_reference(examples, [*texts, texts[0]])
        + [("und", 0.0)] * 2
    )


def test_texts_without_known_features_get_fallback_predictions(spark):
    examples = [
        make_doc(1, "kaka", "bb"),
        make_doc(2, "lulu", "aa"),
        make_doc(3, "mimi", None),
        make_doc(4, None, "aa"),
    ]
    predictions = predict_languages(
        spark, examples, [None, "", "12 + 3!", "語語", "mimi"]
    )
    assert predictions == [("und", 0.0)] * 3 + [("aa", 0.5)] * 2
    assert predict_languages(spark, [], ["kaka"]) == [("und", 0.0)]


def test_long_texts_are_not_truncated_and_few_examples_suffice(spark):
    examples = [
        make_doc(n, prose(n, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    texts = [f"{prose(1, 5_000, 'aa')} {prose(2, 20_000, 'bb')}", prose(3, 20, "cc")]
    predictions = predict_languages(spark, examples, texts, max_examples=10)
    assert [lang for lang, _ in predictions] == ["bb", "cc"]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = [*SYLLABLES] * 20
    rows = [
        make_doc(n, prose(n, 40, lang), "wrong" if is_held_out(n) else lang)
        for n, lang in enumerate(langs)
    ]
    result_df = queries.language_id(spark, write_corpus(tmp_path, rows))
    assert collect_column_by_id(result_df, "lang_pred") == langs
    assert collect_column_by_id(result_df, "held_out") == list(
        map(is_held_out, range(len(langs)))
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(sample_dir, "documents")
    }
    held_out_rows = as_dicts(queries.language_id(spark, sample_dir).filter("held_out"))
    assert (
        sum(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows)
        > 0.97 * len(held_out_rows)
        > 150
    )


def test_query_returns_one_row_per_edge_case_document(spark, odd_corpus):
    rows = as_dicts(queries.language_id(spark, odd_corpus))
    assert values(rows, "doc_id") == values(make_edge_case_documents(), "doc_id")
    assert values([row for row in rows if row["lang_pred"] == "und"], "doc_id") == [
        101,
        102,
        103,
        104,
        None,
    ]
    assert all(0 <= row["score"] <= 1 and row["held_out"] is not None for row in rows)


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than"):
        predict_languages(spark, [make_doc(n, "a", str(n)) for n in range(600)], [])
