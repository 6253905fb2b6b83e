"""Self-learning screening of transfers with embeddings precomputed by an external encoder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit

from txnscreen.operators.batching import assign_batches
from txnscreen.operators.cascade import Cascade
from txnscreen.operators.entries import last_learned_number
from txnscreen.operators.matching import Matcher
from txnscreen.operators.models import Model, CachedModel
from txnscreen.operators.vectors import (
    PRECOMPUTED_ENCODER,
    DIMENSIONS,
    deduplicate_transfer_vectors,
    filter_valid_embeddings,
)
from txnscreen.plans.knowledge import validate_encoder
from txnscreen.plans.screening import get_latest_run_id
from txnscreen.settings import DEFAULT_SETTINGS, ScreeningSettings
from txnscreen.sources.store import Store


def screen_vectors(
    store: Store,
    transfer_vectors: DataFrame,
    model: Model,
    settings: ScreeningSettings = DEFAULT_SETTINGS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Screen each embedded transfer, append learned entries to the knowledge base, and return the decisions.

    No rules are applied, and a learned entry reuses its transfer's embedding. The optional `transaction_text`
    column is used in prompts and learned documents.
    """
    run_id = get_latest_run_id(store) + 1
    active_entries = store.knowledge_base.read()
    all_entries = store.entries_ever_held()
    last_learned_no, encoders = all_entries.agg(
        last_learned_number(), collect_set("encoder")
    ).first()
    validate_encoder(encoders, PRECOMPUTED_ENCODER)

    transfers = assign_batches(
        deduplicate_transfer_vectors(transfer_vectors, dimensions), settings.batch_size
    )
    text = (
        coalesce("transaction_text", lit(""))
        if "transaction_text" in transfers.columns
        else lit("")
    )
    cascade_input = transfers.withColumns(
        {"rule_no": lit(None).cast("int"), "transaction_text": text}
    )
    cascade = Cascade(
        CachedModel(model, store.replies, run_id), PRECOMPUTED_ENCODER, settings
    )
    matcher = Matcher(
        filter_valid_embeddings(active_entries, dimensions), PRECOMPUTED_ENCODER
    )
    screening = cascade.decide(cascade_input, matcher, last_learned_no)
    if screening.learned is not None:
        store.knowledge_base.append(
            screening.learned.withColumn("run_id", lit(run_id).cast("bigint"))
        )
    return screening.decisions
