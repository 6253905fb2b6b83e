"""Queries that run each corpus operator with default settings on a full table from a data directory."""

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    nvl,
    sha2,
    size,
    when,
)

from txnscreen.llm import language, mixing, quality
from txnscreen.llm.bpe import codec
from txnscreen.llm.bpe.vocabulary import Vocabulary
from txnscreen.llm.dedup.texts import find_near_copies
from txnscreen.llm.dedup.vectors import find_similar_vectors
from txnscreen.llm.records import files
from txnscreen.llm.scans import identifiers, licenses, personal_data, secrets
from txnscreen.llm.search.postings import build_index
from txnscreen.llm.search.ranking import search
from txnscreen.llm.text.batches import with_computed_columns
from txnscreen.llm.text.spans import format_spans
from txnscreen.llm.urls import rules as url_rules
from txnscreen.llm.urls.filtering import build_url_index, classify_urls
from txnscreen.scratch import materialize, create_session_folder

END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
# Crawl-specific rules, mapping a host and path prefix to a verdict.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# DuckDB reference query for the site rule that applies to each page.
SITE_RULES_SQL = r"""
WITH parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT max_by(site || start, length(site || start))
    FROM (VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
                 ('com', '/fr/'), ('com', '/de/')) AS rules(site, start)
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, start)
) AS rule
FROM parts
"""

# DuckDB reference query for the top 10 documents per benchmark item.
BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE side = 'document' GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE side = 'item')
    JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    docs = _texts(spark, data_dir)
    vocabulary = Vocabulary()

    def compute_digests(sequences: pa.ListArray) -> dict:
        decoded = vocabulary.decode(sequences).cast(pa.binary()).to_pylist()
        return {
            "n_tokens": sequences.value_lengths(),
            "ids_sha256": [
                hashlib.sha256(ids).hexdigest() for ids in _as_uint32(sequences)
            ],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded],
        }

    encoded = codec.encode(docs, codec.build_lexicon(docs, vocabulary)).drop("text")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_computed_columns(
        encoded, schema, compute_digests, col("token_ids")
    ).drop("token_ids")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read them back: where each starts, its size and checksum."""

    def compute_checksums(sequences: pa.ListArray) -> dict:
        checksums = [zlib.crc32(ids) for ids in _as_uint32(sequences)]
        return {"n_tokens": sequences.value_lengths(), "ids_crc32": checksums}

    path = create_session_folder(spark).path
    records = files.read_records(
        files.write_records(_texts(spark, data_dir), path, END_OF_DOCUMENT_ID), path
    )
    checksummed = with_computed_columns(
        records, "n_tokens long, ids_crc32 long", compute_checksums, col("token_ids")
    )
    return checksummed.select(
        "doc_id", "start", "n_tokens", "ids_crc32", "shard", "offset"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.filter(~held_out()))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family mentions, matched notices and highest notice coverage."""
    docs = _texts(spark, data_dir)

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return licenses.scan_licenses(docs, licenses.build_license_index(docs)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        nvl(array_max("notices.coverage"), lit(0.0)).alias("score"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one kept from each cluster."""
    return find_near_copies(_texts(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def similar_vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's number of same-label matches, its connected component and whether it is kept."""
    components = find_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document, by checked forms and by patterns learned from the corpus."""
    docs = _texts(spark, data_dir)
    scan_results = personal_data.find_personal_data(
        docs, personal_data.learn_patterns(docs)
    )
    return _summarize_spans(scan_results, identifiers.KINDS)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using known formats and the variable names literals are assigned to."""
    return _summarize_spans(
        secrets.find_secrets(_texts(spark, data_dir)), secrets.BASE_KINDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 1, 2, 3."""
    sized_docs = mixing.with_size_and_mix_key(read_documents(spark, data_dir))
    sized_docs = materialize(sized_docs.select("doc_id", "source", "size", "mix_key"))
    targets = mixing.compute_source_targets(
        mixing.with_round_robin_weights(
            mixing.compute_source_sizes(sized_docs), SOURCE_WEIGHTS
        )
    )
    mix_plan = mixing.plan_mix(sized_docs, targets)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, compression metrics and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    compression_cols = (
        "band_verdict",
        "compression_ratio",
        "repetitive_share",
        "incompressible_share",
    )
    docs = _texts(spark, data_dir)
    evaluated = quality.evaluate_quality(docs, quality.fit_bands(docs))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *compression_cols
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by site `rule`, falling back to a standard `pattern` and defaulting to allow."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = url_rules.create_rules_df(spark, SITE_RULES, url_rules.STANDARD_PATTERNS)

    def get_matched_rule(kind: str) -> Column:
        return when(col("rule_kind") == kind, col("rule"))

    rule = get_matched_rule(url_rules.SITE).alias("rule")
    pattern = get_matched_rule(url_rules.PATTERN).alias("pattern")
    classified = classify_urls(pages, build_url_index(rules, pages))
    return classified.select("page_id", "host", "path", rule, "verdict", pattern)


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 documents per benchmark item to detect benchmark contamination."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    hits = search(
        build_index(_texts(spark, data_dir)),
        items.selectExpr("item_id AS query_id", "text"),
    )
    return hits.withColumnRenamed("query_id", "item_id")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _summarize_spans(scan_results: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus a formatted list of all spans."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_results.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _as_uint32(sequences: pa.ListArray) -> Iterator[memoryview]:
    """Return each sequence's token ids as a little-endian uint32 buffer."""
    ids = sequences.flatten().to_numpy().astype("<u4")
    offsets = sequences.offsets.to_numpy()
    return (
        ids[start:end].data for start, end in pairwise((offsets - offsets[0]).tolist())
    )
