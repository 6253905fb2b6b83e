"""The screening store: tables for the decisions, batch logs and learned entries of screening runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnscreen.filesystem import HadoopFolder
from txnscreen.sources import tables
from txnscreen.sources.decision_table import DecisionTable
from txnscreen.sources.parquet_table import ParquetTable

RESULTS_SCHEMA = f"""
    {tables.TRANSACTION_RESULTS_SCHEMA}, file_name string, amount_received double, receiving_currency string,
    is_laundering int, entry_id string, entries_seen bigint, learned boolean
"""
BATCH_LOG_SCHEMA = f"{tables.BATCH_RUNS_SCHEMA}, last_txn_id bigint, last_result_id bigint, settings string"
INGESTED_SCHEMA = f"{tables.TRANSFERS_SCHEMA}, file_name string"
REPLIES_SCHEMA = "run_id bigint, txn_id bigint, reply string, error_text string"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, reason string, line_text string"
DETECTOR_VERSIONS_SCHEMA = (
    "detector string, input_version string, findings_version string"
)
REDECISIONS_SCHEMA = """
    txn_id bigint, withdrawn_entry_id string, reason string, entry_id string, similarity double,
    detection_status string, typology string, risk_level string
"""


class Store:
    """The screening tables under a common root folder.

    Attributes:
        results: One row per decision, with the payment fields of its transfer, partitioned by run and batch.
        valid_decisions: Decisions that passed the latest audit.
        faulty_decisions: Decisions quarantined by the latest audit, with the reason.
        batch_log: One row of counters per batch of a run.
        knowledge_base: Catalogue entries and learned entries, with their embeddings.
        withdrawn_entries: Learned entries removed from the knowledge base, with the reason.
        redecisions: The revised decision for each transfer that had matched a withdrawn entry.
        replies: The raw result of every model call, cached to avoid paying for a call twice.
        summaries: The final totals of each run.
        transfers: Typed rows parsed from raw transfer files.
        batch_directory: An index of batch boundaries within the IDs of the latest input.
        quarantine: Rejected lines from raw files, with the reason and the run, if any.
        embeddings: Transfer embeddings computed in bulk by an encoder.
        backlog: Transfers awaiting a model call.
        watchlist: Accounts flagged by the pattern detectors. See `findings` for each detector's output table.
        searches: Lineage from each version of a detector's findings to its input version.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.results = DecisionTable(
            spark, f"{root}/transaction_results", RESULTS_SCHEMA
        )
        self.valid_decisions = self.table("valid_decisions")
        self.faulty_decisions = self.table("faulty_decisions")
        self.batch_log = self.table(
            "batch_runs", key=["log_id"], columns=BATCH_LOG_SCHEMA
        )
        self.knowledge_base = self.table("knowledge_base")
        self.withdrawn_entries = self.table("withdrawn_entries")
        self.redecisions = self.table(
            "redecisions", ["txn_id", "withdrawn_entry_id"], REDECISIONS_SCHEMA
        )
        self.replies = self.table("model_replies", columns=REPLIES_SCHEMA)
        self.summaries = self.table("run_summaries", key=["run_id"])
        self.transfers = self.table("transfers", columns=INGESTED_SCHEMA)
        self.batch_directory = self.table("batch_directory")
        self.quarantine = self.table("quarantine", columns=QUARANTINE_SCHEMA)
        self.embeddings = self.table("transfer_embeddings")
        self.backlog = self.table("backlog")
        self.watchlist = self.table("watchlist")
        self.searches = self.table("searches", columns=DETECTOR_VERSIONS_SCHEMA)
        self._resets = HadoopFolder(spark, f"{root}/resets")

    def table(
        self, name: str, key: Sequence[str] = (), columns: str | None = None
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}", key, columns)

    def findings(self, detector: str) -> ParquetTable:
        return self.table(f"findings/{detector}")

    def entries_ever_held(self) -> DataFrame:
        """Return active and withdrawn knowledge base entries, since past decisions still reference withdrawn IDs."""
        active = self.knowledge_base.read()
        if not self.withdrawn_entries.exists():
            return active
        withdrawn = self.withdrawn_entries.read().join(active, "entry_id", "left_anti")
        return active.unionByName(
            withdrawn.drop("embedding", "encoder", "reason"), allowMissingColumns=True
        )

    def prepare(self) -> None:
        """Create the tables that a run appends to, and add missing columns to existing ones."""
        for table in (self.results, self.batch_log, self.replies):
            table.prepare()

    def forget_runs(self) -> None:
        """Truncate all run output except the knowledge base. This resets the run ID sequence."""
        self._resets.write(str(self.reset_count() + 1), b"")
        run_tables = self.batch_log, self.results, self.replies, self.summaries
        audit_tables = self.valid_decisions, self.faulty_decisions
        for table in (
            *run_tables,
            *audit_tables,
            self.quarantine,
            self.backlog,
            self.redecisions,
        ):
            if table.exists():
                table.clear()

    def reset_count(self) -> int:
        return len(self._resets.glob("*"))
