"""Jobs that populate the stored knowledge base."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from txnscreen.functions.descriptions import transaction_text
from txnscreen.operators import entries
from txnscreen.operators.call_log import first_calls, get_usable_answers
from txnscreen.operators.encoders import WORD_COUNT_ENCODER, Encoder
from txnscreen.operators.ordered import with_row_number
from txnscreen.scratch import materialize, scratch_scope
from txnscreen.sources.store import Store


def load_catalogue(
    store: Store, typologies: DataFrame, encoder: Encoder = WORD_COUNT_ENCODER
) -> None:
    """Create or overwrite the knowledge base with one newly embedded entry per typology."""
    store.knowledge_base.replace(entries.build_catalogue_entries(typologies, encoder))
    if store.withdrawn_entries.exists():
        store.withdrawn_entries.clear()


def import_entries(
    store: Store, kb_entries: DataFrame, encoder: Encoder = WORD_COUNT_ENCODER
) -> None:
    """Overwrite the knowledge base with `kb_entries`, embedded by `encoder`.

    Pass the store's own entries to migrate the knowledge base to another encoder.
    """
    store.knowledge_base.replace(entries.embed_entries(kb_entries, encoder))


def validate_encoder(stored_encoders: list[str], encoder: Encoder) -> None:
    """Raise ValueError on an encoder mismatch, since embeddings from different encoders are not comparable."""
    if mismatched := sorted(set(stored_encoders) - {encoder.name}):
        raise ValueError(
            f"The knowledge base was embedded by {mismatched}, not by {encoder.name!r}"
        )


def learn_from_call_log(
    store: Store,
    model_calls: DataFrame,
    transfers: DataFrame,
    encoder: Encoder = WORD_COUNT_ENCODER,
) -> None:
    """Append an entry for each transfer's first usable logged answer, numbered in call order.

    Transfers that already produced an entry are skipped, so the job is idempotent and never restores
    withdrawn entries.
    """
    all_entries = store.entries_ever_held()
    last_learned_no, encoders = all_entries.agg(
        entries.last_learned_number(), collect_set("encoder")
    ).first()
    validate_encoder(encoders, encoder)
    answers = first_calls(
        get_usable_answers(model_calls),
        "call_id",
        "typology",
        "risk_level",
        "llm_reasoning",
    )
    new_entries = (
        answers.join(
            all_entries.select(col("learned_from").alias("txn_id")),
            "txn_id",
            "left_anti",
        )
        .join(transfers, "txn_id")
        .withColumn("transaction_text", transaction_text())
        .select(
            "txn_id",
            "call_id",
            "typology",
            "risk_level",
            entries.build_learned_document().alias("document"),
        )
    )
    with scratch_scope(store.spark):
        numbered_entries = with_row_number(
            materialize(new_entries), "position", order_by=["call_id"]
        ).withColumns(
            {
                "learned_no": col("position") + last_learned_no,
                "embedding": encoder.encode(col("document")),
            }
        )
        store.knowledge_base.append(
            entries.build_learned_entries(numbered_entries, encoder)
        )
