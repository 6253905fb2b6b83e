"""CLI subcommands. Each takes a SparkSession and the parsed arguments, and returns a result DataFrame."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnscreen.cli import options
from txnscreen.operators.encoders import WORD_COUNT_ENCODER, Encoder
from txnscreen.operators.models import LiveModel, Model, RecordedModel
from txnscreen.operators.sentence_encoder import SentenceEncoder
from txnscreen.plans import knowledge, maintenance, retraction, validation
from txnscreen.plans.embedding import embed_transfers
from txnscreen.plans.ingest import ingest_folder, screen_folder
from txnscreen.plans.screening import (
    ScreeningRun,
    get_latest_run_id,
    get_next_batch_number,
)
from txnscreen.plans.watchlist import build_watchlist
from txnscreen.queries.index import discover_queries
from txnscreen.reports import explorer, publish
from txnscreen.reports.performance import Pricing, reconcile
from txnscreen.settings import LearningMode, ScreeningSettings
from txnscreen.sources import tables
from txnscreen.sources.catalogue import standard_catalogue
from txnscreen.sources.chat_client import ChatClient
from txnscreen.sources.feed import FeedFormat
from txnscreen.sources.preview import preview_folder
from txnscreen.sources.store import Store
from txnscreen.streaming import intake
from txnscreen.streaming.runtime import read_table_stream

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], DataFrame]
OptionGroup = Callable[[ArgumentParser], None]

COMMANDS: dict[Job, tuple[OptionGroup, ...]] = {}

_RUN_OPTIONS = (
    options.store,
    options.catalogue,
    options.encoder,
    options.model,
    options.cascade,
)


def _register_command(*option_groups: OptionGroup) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(job: Job) -> Job:
        COMMANDS[job] = option_groups
        return job

    return register


@_register_command(options.store, options.catalogue, options.encoder)
def load_catalogue(spark: SparkSession, given: Namespace) -> DataFrame:
    """Replace the knowledge base with the typology catalogue."""
    store = Store(spark, given.store)
    knowledge.load_catalogue(store, _read_typologies(spark, given), _encoder(given))
    return store.knowledge_base.read().select("entry_id", "typology", "risk_level")


@_register_command(options.files)
def preview(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show the column names and first transfers of each input file."""
    return preview_folder(spark, given.input, FeedFormat(given.format))


@_register_command(options.files, options.store)
def ingest(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load the input files into a typed table and quarantine malformed lines."""
    return ingest_folder(
        Store(spark, given.store), given.input, FeedFormat(given.format)
    )


@_register_command(options.files_or_ingested, *_RUN_OPTIONS, options.extent)
def screen(spark: SparkSession, given: Namespace) -> DataFrame:
    """Screen the input files, learn from the model's replies, and store the decisions."""
    store = Store(spark, given.store)
    run = _open_run(
        store, given, get_latest_run_id(store) if given.resume else given.run_id
    )
    selected_batch = get_next_batch_number(store) if given.next_batch else given.batch
    first_batch, last_batch = (
        (1, given.batch_limit)
        if selected_batch is None
        else (selected_batch, selected_batch)
    )
    if given.input is None:
        run.screen(
            store.transfers.read(), first_batch, last_batch, store.transfers.version
        )
        return run.write_summary()
    return screen_folder(
        run, given.input, FeedFormat(given.format), first_batch, last_batch
    )


@_register_command(options.arrivals, *_RUN_OPTIONS)
def stream(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run screening and learning as a streaming query over a directory of transfer files."""
    run = _open_run(Store(spark, given.store), given, given.run_id)
    if given.format == options.TYPED_FORMAT:
        streaming_query = intake.start_learning(
            read_table_stream(spark, given.input, "transfers"), run, given.interval
        )
    else:
        streaming_query = intake.start_feed_learning(
            run, given.input, FeedFormat(given.format), given.interval
        )
    streaming_query.awaitTermination()
    return run.write_summary()


@_register_command(options.store, options.report)
def overview(spark: SparkSession, given: Namespace) -> DataFrame:
    """Report totals, risk levels and typologies of the stored decisions."""
    return publish.publish_overview(
        Store(spark, given.store).results.read(), given.report_dir
    )


@_register_command(options.store, options.report, options.pricing)
def performance(spark: SparkSession, given: Namespace) -> DataFrame:
    """Report knowledge base growth, model usage and cost savings from the batch log."""
    batch_log_df = Store(spark, given.store).batch_log.read()
    return publish.publish_performance(
        batch_log_df, given.report_dir, Pricing(given.price, given.model_only)
    )


@_register_command(options.store, options.selection)
def explore(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the stored decisions that match the filters, or show their reasoning or evidence."""
    store = Store(spark, given.store)
    selection = explorer.Selection(
        given.risk_levels, given.statuses, given.typology_names, given.llm_only
    )
    results_df = store.results.read()
    if given.result_id is not None:
        results_df = results_df.filter(results_df.result_id == given.result_id)
    filtered_df = results_df.filter(selection.condition())
    if given.reasoning:
        reasoning_df = explorer.escalated_reasoning(filtered_df)
        if reasoning_df.isEmpty():
            logger.info("There is no escalated decision in this selection")
        return reasoning_df
    if given.evidence:
        return explorer.evidence(
            filtered_df, store.entries_ever_held(), store.replies.read()
        )
    return explorer.filter_decisions(results_df, selection)


@_register_command(options.store)
def check(spark: SparkSession, given: Namespace) -> DataFrame:
    """Reconcile the batch log with the stored decisions and list mismatched batches."""
    store = Store(spark, given.store)
    return reconcile(store.batch_log.read(), store.results.read())


@_register_command(options.store, options.threshold)
def audit(spark: SparkSession, given: Namespace) -> DataFrame:
    """Quarantine stored decisions that fail validation and list them with the failure reason."""
    store = Store(spark, given.store)
    return validation.audit_decisions(store, store.results.read(), given.threshold)


@_register_command(options.store, options.call_log)
def repair(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update decisions whose model call failed, using the reply from a later successful call."""
    return maintenance.repair_failed_calls(
        Store(spark, given.store), _calls(spark, given.calls)
    )


@_register_command(options.store, options.encoder, options.threshold)
def rematch(spark: SparkSession, given: Namespace) -> DataFrame:
    """Rematch decisions deferred by the call limit against the current knowledge base."""
    store = Store(spark, given.store)
    return maintenance.rematch_backlog_by_description(
        store, _encoder(given), given.threshold
    )


@_register_command(options.store, options.call_log, options.transfers, options.encoder)
def learn(spark: SparkSession, given: Namespace) -> DataFrame:
    """Add usable replies from a call log to the knowledge base and count entries by source."""
    store = Store(spark, given.store)
    model_calls_df = _calls(spark, given.calls)
    knowledge.learn_from_call_log(
        store, model_calls_df, _read_transfers(store, given), _encoder(given)
    )
    return store.knowledge_base.read().groupBy("entry_source").count()


@_register_command(options.store, options.catalogue, options.encoder, options.threshold)
def retract(spark: SparkSession, given: Namespace) -> DataFrame:
    """Retract learned entries with an invalid typology or risk level and correct the affected decisions."""
    store = Store(spark, given.store)
    typologies_df = _read_typologies(spark, given)
    return retraction.retract_by_description(
        store, typologies_df, _encoder(given), given.threshold
    )


@_register_command(options.store, options.transfers, options.catalogue)
def watchlist(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run all typology detectors on the transfers and store the findings and flagged accounts."""
    store = Store(spark, given.store)
    version = None if given.transfers else store.transfers.version
    return build_watchlist(
        store, _read_transfers(store, given), _read_typologies(spark, given), version
    )


@_register_command(options.store, options.transfers, options.encoder)
def embed(spark: SparkSession, given: Namespace) -> DataFrame:
    """Store the embedding of every transfer's description."""
    store = Store(spark, given.store)
    return embed_transfers(store, _read_transfers(store, given), _encoder(given))


@_register_command(options.store, options.catalogue, options.encoder)
def reset(spark: SparkSession, given: Namespace) -> DataFrame:
    """Clear all runs and reset the knowledge base to the catalogue."""
    return maintenance.reset(
        Store(spark, given.store), _read_typologies(spark, given), _encoder(given)
    )


@_register_command(options.query)
def query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    return discover_queries()[given.name](spark, given.data)


def _read_typologies(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.typologies is None:
        return standard_catalogue(spark)
    return spark.read.schema(tables.TYPOLOGIES_SCHEMA).parquet(given.typologies)


def _read_transfers(store: Store, given: Namespace) -> DataFrame:
    if given.transfers is None:
        return store.transfers.read()
    return store.spark.read.schema(tables.TRANSFERS_SCHEMA).parquet(given.transfers)


def _calls(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(tables.MODEL_CALLS_SCHEMA).parquet(path)


def _encoder(given: Namespace) -> Encoder:
    return (
        SentenceEncoder(given.sentence_model)
        if given.sentence_model
        else WORD_COUNT_ENCODER
    )


def _model(spark: SparkSession, given: Namespace) -> Model:
    if given.replay:
        return RecordedModel(_calls(spark, given.replay))
    client = ChatClient(*given.model, fallback_model_name=given.fallback_model)
    return LiveModel(
        client,
        _read_typologies(spark, given),
        given.requests_per_minute,
        given.connections,
    )


def _open_run(store: Store, given: Namespace, run_id: int | None) -> ScreeningRun:
    """Return a screening run, seeding the knowledge base from the catalogue if it does not exist yet."""
    learning_mode = LearningMode(given.learning)
    settings = ScreeningSettings(
        given.threshold, given.call_limit, given.batch_size, learning_mode
    )
    if not store.knowledge_base.exists():
        load_catalogue(store.spark, given)
    return ScreeningRun(
        store, _model(store.spark, given), _encoder(given), settings, run_id
    )
