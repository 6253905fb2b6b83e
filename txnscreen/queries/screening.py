"""End-to-end screening runs that replay the gateway log instead of calling the LLM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscreen.functions.decisions import DECISION_COLUMNS
from txnscreen.operators.counters import BATCH_COUNTERS
from txnscreen.operators.vectors import PRECOMPUTED_ENCODER
from txnscreen.plans.knowledge import import_entries
from txnscreen.plans.screening import ScreeningRun, get_next_batch_number
from txnscreen.plans.vector_screening import screen_vectors
from txnscreen.queries.workspace import (
    create_catalogue_store,
    create_empty_store,
    load_recorded_model,
)
from txnscreen.reports.explorer import evidence
from txnscreen.settings import DEFAULT_SETTINGS, LearningMode, ScreeningSettings
from txnscreen.sources.tables import read_table, get_table_version

DECISION_VIEW_COLUMNS = ("txn_id", "batch_number", *DECISION_COLUMNS)
TRIAL_BATCHES = 3


def _run_screening(
    spark: SparkSession,
    data_dir: str,
    settings: ScreeningSettings = DEFAULT_SETTINGS,
    batch_limit: int | None = None,
) -> ScreeningRun:
    run = ScreeningRun(
        create_catalogue_store(spark, data_dir),
        load_recorded_model(spark, data_dir),
        settings=settings,
    )
    run.screen(read_table(spark, data_dir, "transfers"), last_batch=batch_limit)
    return run


def _select_batch_counters(batch_log: DataFrame, *leading_columns: str) -> DataFrame:
    return batch_log.select(
        *leading_columns,
        "batch_number",
        *(col(name).cast("bigint") for name in BATCH_COUNTERS)
    )


def screen_transfers(
    spark: SparkSession, data_dir: str, settings: ScreeningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Screen all transfers, by default learning from each usable answer before the next transfer."""
    return (
        _run_screening(spark, data_dir, settings)
        .decisions()
        .select(*DECISION_VIEW_COLUMNS)
    )


def screen_batch_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all transfers against the knowledge base as of the start of each batch."""
    return screen_transfers(
        spark, data_dir, ScreeningSettings(learning=LearningMode.PER_BATCH)
    )


def screen_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all transfers with LLM calls enabled and learning disabled."""
    return screen_transfers(
        spark, data_dir, ScreeningSettings(learning=LearningMode.OFF)
    )


def screen_first_batches(
    spark: SparkSession, data_dir: str, batch_limit: int = TRIAL_BATCHES
) -> DataFrame:
    """Return the decisions of a trial run that stops at `batch_limit` to conserve LLM quota."""
    run = _run_screening(spark, data_dir, batch_limit=batch_limit)
    run.write_summary()
    return run.decisions().select(*DECISION_VIEW_COLUMNS)


def screen_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the batch after those in the input batch log, using the input knowledge base."""
    store = create_empty_store(spark)
    store.batch_log.replace(read_table(spark, data_dir, "batch_runs"))
    import_entries(store, read_table(spark, data_dir, "kb_entries"))
    run = ScreeningRun(store, load_recorded_model(spark, data_dir))
    batch_number = get_next_batch_number(store)
    input_version = get_table_version(spark, data_dir, "transfers")
    run.screen(
        read_table(spark, data_dir, "transfers"),
        batch_number,
        batch_number,
        input_version,
    )
    return run.decisions().select(*DECISION_VIEW_COLUMNS)


def screening_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-batch counters logged by a self-learning run."""
    return _select_batch_counters(_run_screening(spark, data_dir).log())


def screening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final totals of a self-learning run."""
    return _run_screening(spark, data_dir).write_summary()


def knowledge_base_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue and learned entries in the knowledge base after a self-learning run."""
    entries = _run_screening(spark, data_dir).store.knowledge_base.read()
    return entries.select(
        "entry_id", "document", "typology", "risk_level", "entry_source", "learned_from"
    )


def decision_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision of a self-learning run with its stored description, document and reply."""
    run = _run_screening(spark, data_dir)
    with_evidence = evidence(
        run.decisions(), run.store.entries_ever_held(), run.store.replies.read()
    )
    return with_evidence.drop("result_id", "similarity")


def rerun_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the same input twice, reusing the first run's learned entries, and return the batch log."""
    store = _run_screening(spark, data_dir).store
    ScreeningRun(store, load_recorded_model(spark, data_dir)).screen(
        read_table(spark, data_dir, "transfers")
    )
    return _select_batch_counters(
        store.batch_log.read().withColumn("run_no", col("run_id").cast("int")), "run_no"
    )


def vector_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run self-learning screening on the embedded transfers, starting from the input knowledge base."""
    store = create_empty_store(spark)
    import_entries(
        store, read_table(spark, data_dir, "kb_entries"), PRECOMPUTED_ENCODER
    )
    decisions = screen_vectors(
        store,
        read_table(spark, data_dir, "transfer_vectors"),
        load_recorded_model(spark, data_dir),
    )
    return decisions.select(
        "txn_id",
        "batch_number",
        "detection_status",
        "typology",
        "match.similarity",
        "learned",
    )
