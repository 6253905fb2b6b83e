"""Schemas and readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from txnscreen.filesystem import HadoopFolder

TRANSFERS_SCHEMA = """
    txn_id bigint, ts timestamp_ntz, from_bank string, from_account string, to_bank string,
    to_account string, amount_received double, receiving_currency string, amount_paid double,
    payment_currency string, payment_format string, is_laundering int
"""
FEED_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
TYPOLOGIES_SCHEMA = "entry_id string, typology string, risk_level string, description string, indicators string"
KB_ENTRIES_SCHEMA = """
    entry_id string, document string, typology string, risk_level string, entry_source string,
    learned_at timestamp_ntz, embedding array<float>
"""
TRANSFER_VECTORS_SCHEMA = (
    "txn_id bigint, encoded_at timestamp_ntz, embedding array<float>"
)
MODEL_CALLS_SCHEMA = """
    call_id bigint, txn_id bigint, called_at timestamp_ntz, model_name string, reply string,
    error_text string, token_usage struct<prompt_tokens: int, completion_tokens: int>
"""
TRANSACTION_RESULTS_SCHEMA = """
    result_id bigint, run_id bigint, batch_number bigint, txn_id bigint, ts timestamp_ntz,
    from_bank string, from_account string, to_bank string, to_account string, amount_paid double,
    payment_currency string, payment_format string, detection_status string, risk_level string,
    typology string, similarity double, rule_triggered string, escalated_to_llm int, llm_reasoning string
"""
BATCH_RUNS_SCHEMA = """
    log_id bigint, run_id bigint, batch_number bigint, total_transactions int, rag_resolved int,
    llm_escalated int, llm_unknown int, knowledge_base_size int, run_timestamp timestamp_ntz
"""
EXPLORER_FILTERS_SCHEMA = """
    filter_id bigint, risk_levels array<string>, statuses array<string>, typology_names array<string>,
    llm_only boolean
"""

SCHEMAS = {
    "transfers": TRANSFERS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "typologies": TYPOLOGIES_SCHEMA,
    "kb_entries": KB_ENTRIES_SCHEMA,
    "transfer_vectors": TRANSFER_VECTORS_SCHEMA,
    "model_calls": MODEL_CALLS_SCHEMA,
    "transaction_results": TRANSACTION_RESULTS_SCHEMA,
    "batch_runs": BATCH_RUNS_SCHEMA,
    "explorer_filters": EXPLORER_FILTERS_SCHEMA,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema.

    If `missing_ok` is set, return an empty DataFrame when the table does not exist.
    """
    path = f"{data_dir}/{name}.parquet"
    if missing_ok and not HadoopFolder(spark, path).exists():
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version identifier for the table, which changes when files are added or replaced."""
    return HadoopFolder(spark, f"{data_dir}/{name}.parquet").signature()
