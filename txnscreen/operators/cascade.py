"""The screening cascade over numbered batches: rules, nearest-entry match, capped LLM calls and learning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from txnscreen.functions.decisions import was_llm_called
from txnscreen.functions.replies import is_usable
from txnscreen.operators.encoders import WORD_COUNT_ENCODER, Encoder
from txnscreen.operators.escalation import (
    select_escalations,
    to_requests,
    apply_replies,
)
from txnscreen.operators.learning import ORDER_COLUMN_BY_MODE, Learner
from txnscreen.operators.matching import Matcher, decision_before_model, is_weak_match
from txnscreen.operators.models import Model
from txnscreen.scratch import materialize
from txnscreen.settings import DEFAULT_SETTINGS, LearningMode, ScreeningSettings


@dataclass(frozen=True)
class ScreeningResult:
    """The output of the screening cascade.

    Attributes:
        decisions: The input rows with the decision columns and entry_id; `entries_seen`, the number of
            knowledge base entries visible to the row; `weak_at_start`, whether it was a weak match against
            the initial entries; and `learned`, whether its answer became an entry.
        learned: The new entries, or None if there are none.
    """

    decisions: DataFrame
    learned: DataFrame | None


@dataclass(frozen=True)
class Cascade:
    """Screens transfers mostly in parallel, with the same result as sequential processing in input order."""

    model: Model
    encoder: Encoder = WORD_COUNT_ENCODER
    settings: ScreeningSettings = DEFAULT_SETTINGS

    def decide(
        self,
        transfers: DataFrame,
        matcher: Matcher,
        last_learned_no: int = 0,
        calls_used: Column | int = 0,
    ) -> ScreeningResult:
        """Screen rows with txn_id, batch_number, rule_no and transaction_text.

        Once the learned entries are known, each decision depends only on its own batch and the entries
        visible to it. Learning therefore runs first, and the decisions follow in one parallel pass.

        Args:
            transfers: The rows returned by `describe_undecided`.
            matcher: A matcher over the initial knowledge base.
            last_learned_no: The last learned entry number in use; new entries are numbered after it.
            calls_used: The calls already made for a row's batch, when resuming a partial batch.
        """
        threshold = self.settings.threshold
        rows = transfers.withColumn(
            "calls_left", lit(self.settings.call_limit) - calls_used
        )
        matched = matcher.match(rows).withColumn(
            "weak_at_start", is_weak_match(threshold)
        )
        # Only weak matches can reach the model, so only they are shuffled or read twice from here on.
        matched = materialize(matched, split_by="weak_at_start")
        weak = matched.filter("weak_at_start")
        resolved = matched.filter("NOT weak_at_start")

        learning_enabled = self.settings.learning is not LearningMode.OFF
        learner = Learner(self.model, self.encoder, self.settings)
        learned = learner.learn(weak, last_learned_no) if learning_enabled else None
        if learned is not None:
            order_by = ORDER_COLUMN_BY_MODE[self.settings.learning]
            rematcher = Matcher(
                learned.withColumnRenamed("learned_from", "txn_id"),
                self.encoder,
                order_by,
            )
            weak = materialize(rematcher.improve(weak, order_by))
            resolved = rematcher.improve(resolved, order_by)

        requests = materialize(
            to_requests(select_escalations(weak, threshold, col("calls_left")))
        )
        decision = decision_before_model(threshold)
        answered = apply_replies(weak.withColumns(decision), self.model.ask(requests))
        creates_entry = was_llm_called() & is_usable() & lit(learning_enabled)
        decisions = answered.withColumn("learned", creates_entry).unionByName(
            resolved.withColumns({**decision, "learned": lit(False)}),
            allowMissingColumns=True,
        )
        return ScreeningResult(decisions.drop("calls_left"), learned)
