"""Five-stage pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes (spark, docs, sf_dir) and fits any model it needs on `docs` alone. All stages but the last return
DOCUMENT_COLUMNS and drop any other columns. Each stage's output is persisted before the next stage starts, so
losing an executor recomputes at most part of one stage. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, nvl, size, when

from txnscreen.llm import language, mixing
from txnscreen.llm.bpe import codec
from txnscreen.llm.bpe.vocabulary import Vocabulary
from txnscreen.llm.dedup.texts import drop_near_duplicates
from txnscreen.llm.queries import SOURCE_WEIGHTS, held_out, read_documents
from txnscreen.llm.scans import personal_data
from txnscreen.scratch import materialize, scratch_scope, create_session_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages, and fill null `lang` values.

    Texts that are null, contain no letters or match several languages equally are dropped. If no document has
    a `lang`, all are dropped. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language.train_language_model(docs.filter(~held_out()))
    return (
        language.identify_languages(docs, model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn("lang", nvl("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID per cluster. All null texts are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind. Every row stays, and one without personal data stays as it is."""
    docs = _with_original_length(docs)
    return _refresh_char_counts(
        personal_data.redact_personal_data(docs, personal_data.learn_patterns(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of the words.

    A document appears once per epoch that samples it and keeps its ID. At most one document per source is
    truncated to fit the word budget. Documents without words are dropped, and null is treated as a separate source.
    Duplicate rows count as separate documents.
    """
    sized_df = mixing.with_size_and_mix_key(_with_original_length(docs))
    keys_df = materialize(sized_df.select("source", "size", "mix_key"))
    targets_df = mixing.compute_source_targets(
        mixing.with_round_robin_weights(
            mixing.compute_source_sizes(keys_df), SOURCE_WEIGHTS
        )
    )
    return _refresh_char_counts(
        mixing.apply_mix_plan(mixing.plan_mix(sized_df, targets_df, keys_df))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` and whether they decode back to its text. Null texts have no tokens."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    encoded_df = codec.encode_verified(docs, codec.build_lexicon(docs, Vocabulary()))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trips"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_documents(spark, sf_dir)
    session_folder = create_session_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{session_folder.path}/{name}")
        docs = spark.read.parquet(f"{session_folder.path}/{name}")
    return docs


def _with_original_length(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, length("text").alias("length_before"))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` for rows whose text length has changed."""
    n_chars = when(length("text") != col("length_before"), length("text")).otherwise(
        col("n_chars")
    )
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
