"""Tests for retracting learned entries. The entries and their validation errors are synthetic."""

import pytest

from tests.support.faults import killed_at
from tests.support.rows import (
    as_dicts,
    make_unit_vector,
    make_kb_entry,
    frame,
    typology,
    values,
)
from txnscreen.operators.vectors import PRECOMPUTED_ENCODER
from txnscreen.plans.knowledge import import_entries
from txnscreen.plans.retraction import retract_by_description, retract_by_vectors

LEARNED_ENTRY_FIELDS = {"entry_source": "llm_discovered"}
ENTRIES = [
    make_kb_entry(
        "a_both_faults", "cycle", 1.0, risk_level="Severe", **LEARNED_ENTRY_FIELDS
    ),
    make_kb_entry("b_sound", "Cycle", 0.8, **LEARNED_ENTRY_FIELDS),
    make_kb_entry(
        "c_loses_the_tie", "Cycle", 0.8, risk_level="high", **LEARNED_ENTRY_FIELDS
    ),
    make_kb_entry("d_alone", "Cycle", -1.0, risk_level="", **LEARNED_ENTRY_FIELDS),
    make_kb_entry("e_hand_written", "Smurfing", 0.0),
    make_kb_entry("f_no_vector", "Cycle ", 0.0, embedding=[], **LEARNED_ENTRY_FIELDS),
]
EXPECTED_REDECISIONS = [
    (
        1,
        "a_both_faults",
        "off_menu",
        "b_sound",
        pytest.approx(0.8),
        "RAG_MATCH",
        "Cycle",
        "High",
    ),
    (3, "d_alone", "bad_risk", "e_hand_written", 0.0, "LLM_ESCALATION", None, None),
]


@pytest.fixture
def retract(spark, store):
    import_entries(store, frame(spark, "kb_entries", ENTRIES), PRECOMPUTED_ENCODER)
    txn_cosines = [(1, 1.0), (1, 1.0), (2, 0.8), (3, -1.0), (4, 0.0)]
    rows = [
        {"txn_id": txn_id, "embedding": make_unit_vector(cosine)}
        for txn_id, cosine in txn_cosines
    ]
    vectors_df = frame(spark, "transfer_vectors", [*rows, {"txn_id": 5}])
    return lambda: retract_by_vectors(
        store, frame(spark, "typologies", [typology()]), vectors_df
    )


@pytest.mark.parametrize("stopped_at", [None, "withdrawn_entries", "knowledge_base"])
def test_retraction_is_idempotent_across_reruns_and_restarts(
    store, retract, stopped_at
):
    original_entries = {
        row["entry_id"]: row for row in as_dicts(store.knowledge_base.read())
    }
    if stopped_at:
        with killed_at(stopped_at):
            retract()
    else:
        retract()

    redecisions_df = retract()

    assert values(redecisions_df, *redecisions_df.columns) == EXPECTED_REDECISIONS
    remaining_entries = as_dicts(store.knowledge_base.read().orderBy("entry_id"))
    assert remaining_entries == [
        original_entries["b_sound"],
        original_entries["e_hand_written"],
    ]
    assert values(store.withdrawn_entries.read(), "entry_id", "reason") == [
        ("a_both_faults", "off_menu"),
        ("c_loses_the_tie", "bad_risk"),
        ("d_alone", "bad_risk"),
        ("f_no_vector", "off_menu"),
    ]


def test_retraction_history_persists_after_encoder_and_typology_changes(
    spark, store, retract
):
    retract()
    import_entries(store, store.knowledge_base.read())

    retract_by_description(store, frame(spark, "typologies", []))

    assert values(store.knowledge_base.read(), "entry_id") == ["e_hand_written"]
    assert values(store.entries_ever_held(), "document") == [
        row["document"] for row in ENTRIES
    ]
