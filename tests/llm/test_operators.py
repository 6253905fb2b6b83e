"""Tests for behavior shared by all corpus operators and queries."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from tests.llm.corpus import (
    make_docs_df,
    run_duckdb_query,
    replace_random_words,
    make_edge_case_documents,
    prose,
)
from tests.support.rows import assert_same_rows, get_query_plan, values
from txnscreen.llm import frames, language, mixing, quality, queries
from txnscreen.llm.bpe import codec
from txnscreen.llm.bpe.vocabulary import Vocabulary
from txnscreen.llm.dedup import texts, vectors
from txnscreen.llm.records import files
from txnscreen.llm.scans import licenses, personal_data, secrets
from txnscreen.llm.text.batches import SLICE_BYTES, iter_slices
from txnscreen.scratch import create_session_folder

EXPECTED_SCHEMAS = {
    queries.bpe_round_trip: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    queries.token_records: "doc_id long, start long, n_tokens long, ids_crc32 long, shard int, offset long",
    queries.language_id: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.license_scan: """doc_id long, n_words long, n_base long, first_word long, last_word long,
        base_labels string, labels string, score double""",
    queries.near_copy_classes: "doc_id long, class_id long, kept boolean",
    queries.similar_vector_classes: "vec_id long, n_links long, component_id long, kept boolean",
    queries.personal_data_scan: """doc_id long, n_email long, n_ip long, n_card long, n_phone long,
        base_sha256 string, spans string""",
    queries.source_mix: "doc_id long, size long, source_size long, target double, taken long, source string",
    queries.compression_quality: """
        doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean, band_verdict string, compression_ratio double,
        repetitive_share double, incompressible_share double""",
    queries.secret_scan: """doc_id long, n_assign long, n_access long, n_hex long,
        base_sha256 string, spans string""",
    queries.url_filter: "page_id long, host string, path string, rule string, verdict string, pattern string",
    queries.lexical_search: "item_id long, rank int, doc_id long, score long",
}
REFERENCE_SQL = {
    queries.license_scan: licenses.FAMILY_MENTIONS_SQL,
    queries.similar_vector_classes: vectors.COSINE_CLUSTERS_SQL,
    queries.personal_data_scan: personal_data.IDENTIFIER_COUNTS_SQL,
    queries.compression_quality: quality.REPETITION_COUNTS_SQL,
    queries.secret_scan: secrets.SECRET_COUNTS_SQL,
    queries.url_filter: queries.SITE_RULES_SQL,
    queries.lexical_search: queries.BEST_DOCUMENTS_SQL,
}
# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    KEPT class_id class_size node load group bucket weight count size mix_key source_size target
    taken epoch before spans score lang_pred language level key n_words mentions notices token_ids decoded
    start shard cell n_links component component_id piece pattern base_failed a.b""".split()


def round_trip(docs):
    vocabulary = Vocabulary()
    return codec.decode(
        codec.encode(docs, codec.build_lexicon(docs, vocabulary)), vocabulary
    )


def records(docs):
    path = create_session_folder(docs.sparkSession).path
    return files.read_records(files.write_records(docs, path, 2), path)


def mix(docs):
    sized_df = mixing.with_size_and_mix_key(docs)
    targets = mixing.compute_source_targets(
        mixing.with_round_robin_weights(mixing.compute_source_sizes(sized_df), [1]),
        share=1.5,
    )
    return mixing.apply_mix_plan(mixing.plan_mix(sized_df, targets))


OPERATORS = {
    "bpe": round_trip,
    "records": records,
    "language": lambda docs: language.identify_languages(
        docs, language.train_language_model(docs)
    ),
    "licenses": lambda docs: licenses.scan_licenses(
        docs, licenses.build_license_index(docs)
    ),
    "near copies": texts.find_near_copies,
    "vectors": vectors.find_similar_vectors,
    "personal data": lambda docs: personal_data.find_personal_data(
        docs, personal_data.learn_patterns(docs)
    ),
    "mixing": mix,
    "quality": lambda docs: quality.evaluate_quality(docs, quality.fit_bands(docs)),
    "secrets": secrets.find_secrets,
}


@pytest.fixture
def small_corpus(spark):
    # The email address and password are synthetic.
    docs = make_docs_df(
        spark,
        [
            prose(1),
            replace_random_words(prose(1), 1, 1),
            "MIT License a@b.example password=Abc12345",
        ],
    )
    vec_id = col("doc_id")
    return docs.withColumns(
        {"vec_id": vec_id, "label": lit(1), "embedding": array(lit(3), vec_id**3)}
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    REFERENCE_SQL.items(),
    ids=[q.__name__ for q in REFERENCE_SQL],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(run_duckdb_query(statement, sample_dir), query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.personal_data_scan,
        queries.compression_quality,
        queries.secret_scan,
    ],
)
def test_scans_return_one_row_per_edge_case_document(spark, odd_corpus, query):
    assert values(query(spark, odd_corpus), "doc_id") == values(
        make_edge_case_documents(), "doc_id"
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(small_corpus, operator):
    baseline_df = operator(small_corpus)
    with_extras_df = operator(
        small_corpus.withColumns({name: lit("extra") for name in CLASHING_NAMES})
    )
    assert_same_rows(baseline_df, with_extras_df)
    extra_columns = [
        name for name in with_extras_df.columns if name not in baseline_df.columns
    ]
    assert not extra_columns or set(values(with_extras_df, *extra_columns)) == {
        ("extra",) * len(extra_columns)
    }


@pytest.mark.parametrize("name", ["near copies", "vectors", "mixing"])
def test_results_are_unchanged_with_broadcast_disabled(small_corpus, monkeypatch, name):
    expected_df = OPERATORS[name](small_corpus)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", -1)
    assert_same_rows(OPERATORS[name](small_corpus), expected_df)


def test_filter_on_udf_output_evaluates_udf_once(spark, odd_corpus):
    filtered_df = (
        quality.evaluate_quality(queries.read_documents(spark, odd_corpus))
        .filter("kept")
        .select("n_words")
    )
    assert get_query_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert "ReadSchema: struct<text:string>" in get_query_plan(filtered_df)


def test_slices_are_bounded_and_never_split_a_text():
    sizes = [SLICE_BYTES // 3, SLICE_BYTES // 3, 2 * SLICE_BYTES, 0, 5]
    assert [
        len(batch) for batch in iter_slices(pa.array(["x" * size for size in sizes]))
    ] == [2, 1, 2]


def test_keep_most_frequent_excludes_ties_at_cutoff(spark):
    counts_df = spark.createDataFrame(
        [("a", 9), ("a", 5), ("a", 5), ("b", 1), ("b", 2)], ["name", "count"]
    )
    most_frequent_df = frames.keep_most_frequent(counts_df, 2, ["name"])
    assert values(most_frequent_df, "name", "count") == [("a", 9), ("b", 1), ("b", 2)]
