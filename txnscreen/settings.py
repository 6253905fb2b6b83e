"""Configuration for a screening run."""

from dataclasses import dataclass
from enum import Enum

MATCH_THRESHOLD = 0.45
CALL_LIMIT = 29
BATCH_SIZE = 200
PRICE_PER_CALL_USD = 0.0008


class LearningMode(Enum):
    """Controls when entries learned from LLM answers become available for matching."""

    PER_TRANSFER = "per-transfer"
    PER_BATCH = "per-batch"
    OFF = "off"


@dataclass(frozen=True)
class ScreeningSettings:
    """Decision and batching parameters for a screening run.

    Attributes:
        threshold: Minimum similarity for the nearest knowledge base entry to resolve a transfer.
        call_limit: Maximum number of LLM calls per batch.
        batch_size: Number of transfers per batch.
        learning: When learned entries become visible.
        batches_per_commit: Number of batches per commit; an interrupted run loses at most this much work.
            By default it scales with the cluster size, so that each commit fully utilizes the cluster.
        learning_window: Number of weak matches compared pairwise and processed in order per learning step.

    `batches_per_commit` and `learning_window` do not affect decisions.
    """

    threshold: float = MATCH_THRESHOLD
    call_limit: int = CALL_LIMIT
    batch_size: int = BATCH_SIZE
    learning: LearningMode = LearningMode.PER_TRANSFER
    batches_per_commit: int | None = None
    learning_window: int = 20_000

    def __post_init__(self) -> None:
        if self.call_limit < 0:
            raise ValueError("call_limit must not be negative")
        for name in ("batch_size", "batches_per_commit", "learning_window"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1")

    def describe(self) -> str:
        """Format the settings that affect decisions, as recorded in the batch log."""
        return (
            f"threshold={float(self.threshold)}, call_limit={self.call_limit}, "
            f"batch_size={self.batch_size}, learning={self.learning.value}"
        )


DEFAULT_SETTINGS = ScreeningSettings()
