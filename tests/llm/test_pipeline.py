"""The stages of the corpus pipeline, one by one and together. The personal data is made up."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    make_doc,
    replace_random_words,
    make_edge_case_documents,
    prose,
    write_corpus,
)
from tests.support.rows import as_dicts, assert_same_rows, values
from txnscreen.llm.queries import read_documents


@pytest.fixture
def stage(spark, odd_corpus):
    """Return a function that runs a stage on the edge-case documents, with conflicting column names added."""
    extra_columns = {
        name: lit("extra")
        for name in ("score", "kept", "size", "token_ids", "length_before")
    }
    docs = read_documents(spark, odd_corpus).withColumns(extra_columns)

    def run_stage(name):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
        assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes[:5]
        return as_dicts(result_df)

    return run_stage


def test_language_stage_drops_only_texts_without_a_language(stage):
    rows = stage("language_id")
    rows_with_letters = [
        row
        for row in make_edge_case_documents()
        if any(map(str.isalpha, row["text"] or ""))
    ]
    assert_same_rows(
        rows, [row | {"lang": row["lang"] or "aa"} for row in rows_with_letters]
    )


def test_dedup_stage_drops_duplicate_row_and_second_blank_text(stage):
    rows = make_edge_case_documents()
    assert_same_rows(
        stage("near_dedup"), [row for row in rows[1:] if row["doc_id"] != 103]
    )


def test_redaction_stage_leaves_clean_documents_unchanged(stage):
    assert_same_rows(stage("personal_data"), make_edge_case_documents())


def test_mixing_stage_preserves_word_count(stage):
    def count_words(rows):
        return sum(len((row["text"] or "").split()) for row in rows)

    mixed_rows = stage("source_mix")
    assert count_words(mixed_rows) == pytest.approx(
        count_words(make_edge_case_documents()), abs=3
    )
    assert values(mixed_rows, "doc_id").count(2) == 3
    assert all(row["n_chars"] in (None, len(row["text"])) for row in mixed_rows)


def test_encoding_stage_encodes_every_row(stage):
    encoded_rows = stage("bpe_encoding")
    assert values(encoded_rows, "doc_id") == values(
        make_edge_case_documents(), "doc_id"
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in encoded_rows
    )


def test_output_tokens_reflect_all_stages(spark, tmp_path, tokenizer):
    rows = [
        make_doc(n, prose(n, 100, lang), lang, "large")
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    pii_text = f"{prose('letter', 100)} write to ann@mail.example"
    small_source_texts = (
        pii_text,
        replace_random_words(pii_text, 1, 1),
        pii_text,
        "404 404",
        "語語 語",
    )
    rows += [
        make_doc(100 + n, text, None, "small")
        for n, text in enumerate(small_source_texts)
    ]
    result = as_dicts(corpus_pipeline.run(spark, write_corpus(tmp_path, rows)))

    small_source_rows = [row for row in result if row["source"] == "small"]
    small_source_rows = [
        (row["doc_id"], tokenizer.decode(row["token_ids"])) for row in small_source_rows
    ]
    assert (
        small_source_rows
        == [(100, pii_text.replace("ann@mail.example", "<EMAIL>"))] * 3
    )
    assert (
        sum(len(tokenizer.decode(row["token_ids"]).split()) for row in result)
        == 30 * 100 + 103
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
