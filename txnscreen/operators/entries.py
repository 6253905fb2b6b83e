"""Builders and column expressions for knowledge base entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    greatest,
    lit,
    localtimestamp,
    regexp_extract,
    when,
)

from txnscreen.functions.descriptions import build_entry_document
from txnscreen.operators.encoders import Encoder

# The entry_source of an entry learned from a model answer, and the format of its entry_id.
LEARNED_SOURCE = "llm_discovered"
LEARNED_ID_FORMAT = "llm_discovered_%03d"
_LEARNED_ID_PATTERN = r"\Allm_discovered_([0-9]+)\z"

# Lineage columns that record an entry's origin. All are null for a catalogue entry.
_LINEAGE_COLUMN_TYPES = {
    "entry_source": "string",
    "learned_no": "bigint",
    "learned_from": "bigint",
    "learned_at": "timestamp_ntz",
    "call_id": "bigint",
    "run_id": "bigint",
    "batch_number": "bigint",
}


def is_learned() -> Column:
    return col("entry_source").eqNullSafe(LEARNED_SOURCE)


def last_learned_number(among: Column | None = None) -> Column:
    """Return an aggregate for the number after which new entries can be numbered without an id collision.

    This is the count of learned entries or the highest number in an id, whichever is larger, since imported
    and withdrawn entries leave gaps. Numbers that overflow 64 bits can never be reached and are ignored.
    """
    among = lit(True) if among is None else among
    id_number = regexp_extract("entry_id", _LEARNED_ID_PATTERN, 1).try_cast("bigint")
    return greatest(count_if(among & is_learned()), F.max(when(among, id_number)))


def build_learned_document() -> Column:
    """Build a learned entry's document from the model's reasoning, with the transfer text as indicators."""
    return build_entry_document("llm_reasoning", "transaction_text")


def embed_entries(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Build entries by embedding rows with entry_id, document, typology and risk_level."""
    return _select_entry_columns(
        documents.withColumn("embedding", encoder.encode(col("document"))), encoder
    )


def build_catalogue_entries(typologies: DataFrame, encoder: Encoder) -> DataFrame:
    """Build one entry per typology in the hand-written catalogue."""
    documents = typologies.withColumn(
        "document", build_entry_document("description", "indicators")
    )
    return embed_entries(documents, encoder)


def build_learned_entries(answers: DataFrame, encoder: Encoder) -> DataFrame:
    """Build entries from model answers that already have learned_no, document and embedding."""
    lineage_columns = {
        "entry_id": format_string(LEARNED_ID_FORMAT, "learned_no"),
        "entry_source": lit(LEARNED_SOURCE),
        "learned_from": col("txn_id"),
        "learned_at": localtimestamp(),
    }
    return _select_entry_columns(answers.withColumns(lineage_columns), encoder)


def _select_entry_columns(df: DataFrame, encoder: Encoder) -> DataFrame:
    existing_columns = df.columns
    lineage = [
        name if name in existing_columns else lit(None).cast(data_type).alias(name)
        for name, data_type in _LINEAGE_COLUMN_TYPES.items()
    ]
    encoder_name = lit(encoder.name).alias("encoder")
    return df.select(
        "entry_id",
        "document",
        "typology",
        "risk_level",
        *lineage,
        encoder_name,
        "embedding"
    )
