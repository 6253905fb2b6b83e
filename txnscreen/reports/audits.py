"""Audits that detect unnecessary LLM calls and unreliable decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    min_by,
    struct,
    upper,
    xxhash64,
)

from txnscreen.functions.decisions import is_flagged
from txnscreen.index.segments import EntryIndex
from txnscreen.operators.ordered import with_row_number
from txnscreen.operators.vector_matching import VectorMatcher
from txnscreen.operators.vectors import (
    PRECOMPUTED_ENCODER,
    DIMENSIONS,
    filter_valid_embeddings,
)
from txnscreen.patterns.payments import ACCOUNT_COLUMNS
from txnscreen.scratch import materialize

_REQUIRED_COLUMNS = ["ts", *ACCOUNT_COLUMNS, "amount_paid"]
_PAYMENT_COLUMNS = [
    *_REQUIRED_COLUMNS,
    "payment_currency",
    "amount_received",
    "receiving_currency",
    "payment_format",
]


def resent_transfers(transfers: DataFrame) -> DataFrame:
    """Find transfers that duplicate an earlier one in every payment field, causing repeat screening and alerts.

    Transfers with a null timestamp, account or amount cannot be reliably compared and are excluded.
    """
    payment = struct(*_PAYMENT_COLUMNS)
    hashed = transfers.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
    ).select("txn_id", xxhash64(payment).alias("digest"), payment.alias("payment"))
    payment_groups = hashed.groupBy("digest", "payment").agg(
        F.min("txn_id").alias("original_txn_id"), count("*").alias("copies")
    )
    return (
        hashed.join(
            materialize(payment_groups.filter(col("copies") > 1)), ["digest", "payment"]
        )
        .filter(col("txn_id") != col("original_txn_id"))
        .select("txn_id", "original_txn_id", "copies")
    )


def changed_decisions(results: DataFrame) -> DataFrame:
    """Find transfers whose first and latest stored decisions differ in status, typology or risk level.

    Status comparison is case-insensitive. `cleared` marks transfers that were first flagged but no longer are.
    """
    decision = struct(
        upper("detection_status").alias("status"),
        "typology",
        "risk_level",
        is_flagged().alias("flagged"),
    )
    counts = results.groupBy("txn_id").agg(count("*").alias("times_stored"))
    first_and_latest = (
        results.join(materialize(counts.filter(col("times_stored") > 1)), "txn_id")
        .groupBy("txn_id", "times_stored")
        .agg(
            min_by(decision, "result_id").alias("first"),
            max_by(decision, "result_id").alias("latest"),
        )
    )
    decision_columns = [
        col(prefix)[name].alias(f"{prefix}_{name}")
        for prefix in ("first", "latest")
        for name in ("status", "typology", "risk_level")
    ]
    cleared = col("first.flagged") & ~col("latest.flagged")
    return first_and_latest.filter(col("first") != col("latest")).select(
        "txn_id", "times_stored", *decision_columns, cleared.alias("cleared")
    )


def redundant_entries(
    kb_entries: DataFrame,
    transfer_vectors: DataFrame,
    min_similarity: float = 0.9,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Find near-duplicate entries, pairing each with its most similar older entry.

    Near-duplicates slow down every search and add little value. `conflicts` marks pairs with different
    typologies, where the decision for a transfer close to both is effectively arbitrary. `match_count` is the
    number of transfers in `transfer_vectors` that the entry resolves, which indicates the impact of removing it.
    """
    ordered_entries = with_row_number(
        filter_valid_embeddings(kb_entries, dimensions),
        "position",
        order_by=["learned_at", "entry_id"],
    )
    entries = materialize(
        ordered_entries.select("entry_id", "typology", "embedding", "position")
    )
    index = EntryIndex(
        entries.withColumnRenamed("position", "visible_after"), PRECOMPUTED_ENCODER
    )
    usage = VectorMatcher(kb_entries, dimensions=dimensions).usage(transfer_vectors)
    older_entry = get("neighbours", 0)
    return (
        index.search(
            entries, col("embedding"), as_of=col("position"), floor=lit(min_similarity)
        )
        .filter(older_entry["similarity"] >= min_similarity)
        .select(
            "entry_id",
            "typology",
            older_entry["entry_id"].alias("older_entry_id"),
            older_entry["typology"].alias("older_typology"),
            older_entry["similarity"].alias("similarity"),
            (older_entry["typology"] != col("typology")).alias("conflicts"),
        )
        .join(usage.select("entry_id", "match_count"), "entry_id")
    )
