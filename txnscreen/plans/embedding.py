"""Embed transfers in bulk for searches and models that use stored vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, localtimestamp

from txnscreen.functions.descriptions import transaction_text
from txnscreen.operators.encoders import Encoder
from txnscreen.operators.partitioning import ensure_min_partitions
from txnscreen.sources.store import Store


def embed_transfers(store: Store, transfers: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each transfer's description, then overwrite and return the (txn_id, encoded_at, embedding) table."""
    embedding = encoder.encode(col("text")).alias("embedding")
    descriptions = ensure_min_partitions(transfers).select(
        "txn_id", transaction_text().alias("text")
    )
    store.embeddings.replace(
        descriptions.select("txn_id", localtimestamp().alias("encoded_at"), embedding)
    )
    return store.embeddings.read()
