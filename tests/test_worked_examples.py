"""Small boundary cases with hand-computed expected results. All model replies are synthetic."""

from datetime import date

import pytest

from tests.support.rows import (
    timestamp_at,
    make_model_call,
    make_unit_vector,
    make_kb_entry,
    reply,
    transfer,
    typology,
    values,
    write_data_dir,
)
from txnscreen.queries import patterns, reports, studies, upkeep


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns its sorted rows."""

    def run_query(query, **tables):
        result_df = query(spark, write_data_dir(tmp_path, **tables))
        return values(result_df, *result_df.columns)

    return run_query


def test_fan_in_requires_five_senders_in_under_24_hours(run):
    hours_by_receiver = {"R": [0, 1, 2, 3, 23.5], "LATE": [0, 1, 2, 3, 24]}
    payments = [
        (f"{n % 2}/S{n}", f"9/{receiver}", hours)
        for receiver in hours_by_receiver
        for n, hours in enumerate(hours_by_receiver[receiver])
    ]
    payments.append(("0/S0", "9/R", 5))
    rows = [
        transfer(txn_id, sender, receiver, hours=hours)
        for txn_id, (sender, receiver, hours) in enumerate(payments)
    ]
    assert run(patterns.fan_in_peaks, transfers=rows) == [
        ("9", "R", timestamp_at(23.5), 5, 2, 6)
    ]


def test_fan_out_requires_five_receivers_at_two_banks_on_same_date(run):
    payments = [("1/FAN", f"{2 + n % 2}/R{n}", n) for n in (0, 1, 2, 3, 4, 4)]
    payments += [("1/ONE_BANK", f"2/R{n}", n) for n in range(5)]
    payments += [("1/MIDNIGHT", f"{2 + n % 2}/R{n}", 20 + n) for n in range(5)]
    rows = [
        transfer(txn_id, sender, receiver, hours=hours)
        for txn_id, (sender, receiver, hours) in enumerate(payments)
    ]
    assert run(patterns.fan_out_days, transfers=rows) == [
        ("1", "FAN", date(2026, 3, 6), 5, 2, 6)
    ]


def test_slow_aggregation_requires_small_payments_minimum_total_and_two_week_span(run):
    cases = {
        "SLOW": (625.0, 336),
        "FAST": (625.0, 335),
        "SHORT": (624.0, 336),
        "LARGE": (1000.0, 336),
    }
    payments = [
        (f"1/S{n}", f"2/{receiver}", amount, end_hour if n else 0)
        for receiver, (amount, end_hour) in cases.items()
        for n in range(16)
    ]
    rows = [transfer(txn_id, *payment) for txn_id, payment in enumerate(payments)]
    findings = run(patterns.slow_aggregation, transfers=rows)
    assert findings == [
        ("2", "SLOW", "Euro", 16, 16, 10_000, timestamp_at(0), timestamp_at(336))
    ]


def test_31st_call_within_a_minute_breaches_rate_limit(run):
    seconds_by_model = {"tight": [*range(30), 59], "just in time": [*range(30), 60]}
    calls = [
        make_model_call(
            100 * model_index + n,
            n,
            "x",
            model_name=name,
            called_at=timestamp_at(second / 3600),
        )
        for model_index, name in enumerate(seconds_by_model)
        for n, second in enumerate(seconds_by_model[name])
    ]
    breaches = run(reports.rate_limit_breaches, model_calls=calls + calls[-2:])
    assert breaches == [(30, "tight", timestamp_at(59 / 3600), 31)]


def test_quota_tiers_switch_when_limit_is_exceeded_and_reset_daily(run):
    usage = [(0, 99_999), (1, 1), (2, 1), (3, 499_999), (4, 1), (24, 5)]
    calls = [
        make_model_call(
            n,
            n,
            "x",
            called_at=timestamp_at(hours),
            token_usage={"prompt_tokens": tokens},
        )
        for n, (hours, tokens) in enumerate(usage)
    ]
    assert run(reports.quota_fallback, model_calls=calls + calls[:1]) == [
        (date(2026, 3, 6), "deferred", 1, 1, timestamp_at(4)),
        (date(2026, 3, 6), "fallback", 2, 500_000, timestamp_at(2)),
        (date(2026, 3, 6), "primary", 2, 100_000, timestamp_at(0)),
        (date(2026, 3, 7), "primary", 1, 5, timestamp_at(24)),
    ]


def test_threshold_sweep_and_knowledge_gaps_count_unmatched_transfers(run):
    # The token "ring" dominates the catalogue entry and ten transfers, and is absent from forty others.
    tables = {
        "typologies": [typology(indicators="ring " * 99)],
        "transfers": [
            transfer(n, payment_format="ring " * 99 if n < 10 else "Wire")
            for n in range(50)
        ],
    }
    tables["transfers"].append(transfer(50, receiver="1/A"))
    assert run(studies.threshold_sweep, **tables)[:3] == [
        (30, 15, 10, 40, 15, 25, pytest.approx(0.012)),
        (30, 29, 10, 40, 29, 11, pytest.approx(0.0232)),
        (30, 50, 10, 40, 40, 0, pytest.approx(0.032)),
    ]
    assert run(studies.knowledge_gaps, **tables) == [
        ("Wire", date(2026, 3, 6), 40, 40, 0, 100)
    ]


def test_transfer_is_duplicate_only_if_all_payment_fields_match(run):
    rows = [
        transfer(4),
        transfer(2),
        transfer(9),
        transfer(5, payment_format="Cash"),
        transfer(6, hours=1),
    ]
    rows += transfer(7, amount=None), transfer(8, amount=None)
    assert run(reports.resent_transfers, transfers=rows) == [(4, 2, 3), (9, 2, 3)]


def test_changed_decisions_compares_first_and_latest_decision(run):
    history = [(1, "RAG_MATCH"), (2, "clean"), (3, "CLEAN"), (3, "LLM_ERROR")]
    history += (1, "clean"), (2, "CLEAN"), (3, "CLEAN")
    rows = [
        {"result_id": result_id, "txn_id": txn_id, "detection_status": status}
        for result_id, (txn_id, status) in enumerate(history)
    ]
    changed_rows = run(reports.changed_decisions, transaction_results=rows)
    assert changed_rows == [(1, 2, "RAG_MATCH", None, None, "CLEAN", None, None, True)]


def test_near_duplicate_of_older_entry_is_redundant(run):
    entries = [
        make_kb_entry("z", "Cycle", 1.0),
        make_kb_entry("a", "Stack", 0.95, learned_at=timestamp_at(1)),
        make_kb_entry("b", "Fan", 0.5),
    ]
    vectors = [{"txn_id": 1, "embedding": make_unit_vector(0.94)}]
    near_duplicates = run(
        reports.redundant_entries, kb_entries=entries, transfer_vectors=vectors
    )
    assert near_duplicates == [
        ("a", "Stack", "z", "Cycle", pytest.approx(0.95), True, 1)
    ]


def test_outage_requires_five_consecutive_failures(run):
    calls = [
        make_model_call(
            n,
            n // 2,
            "x" if n in (4, 10) else None,
            called_at=timestamp_at(n),
            error_text=f"e{n}",
        )
        for n in range(12)
    ]
    calls.append(
        make_model_call(99, 0, "x", model_name="other", called_at=timestamp_at(7.5))
    )
    assert run(reports.model_outages, model_calls=calls + calls[:1]) == [
        ("m", 5, timestamp_at(5), timestamp_at(9), 5, 3, "e5")
    ]


def test_rule_blind_spots_reports_rule_edge_cases(run):
    rows = [
        transfer(1, receiver="1/B", amount=9000.0, is_laundering=1),
        transfer(2, receiver="1/B", amount=9999.0),
        transfer(3, amount=9999.5, is_laundering=None),
        transfer(4, receiving_currency=" EURO"),
        transfer(5, amount=9999.0),
        transfer(6, amount=10_000.0),
    ]
    assert run(studies.rule_blind_spots, transfers=rows) == [
        ("between_band_and_threshold", 1, 0, 0, None),
        ("one_currency_spelled_twice", 1, 1, 0, 0),
        ("structuring_within_one_bank", 2, 2, 1, 0.5),
    ]


def test_agreement_increases_when_threshold_excludes_incorrect_match(run):
    agreement = run(
        studies.match_agreement,
        kb_entries=[make_kb_entry("a", "Stack", 1.0)],
        transfer_vectors=[
            {"txn_id": n, "embedding": make_unit_vector(cosine)}
            for n, cosine in enumerate((0.12, 0.07, 0.9))
        ],
        model_calls=[
            make_model_call(1, 0, reply("Stack", "Low")),
            make_model_call(2, 1, reply("Cycle")),
            make_model_call(3, 2, reply("UNKNOWN")),
        ],
    )
    assert agreement == [(5, 2, 1, 1, 50), (10, 1, 1, 0, 100)]


@pytest.mark.parametrize(
    ("sources_by_id", "new_id"),
    [
        ({}, "llm_discovered_001"),
        (
            {"llm_discovered_0041": None, "other": "llm_discovered"},
            "llm_discovered_042",
        ),
        (
            dict.fromkeys(["llm_discovered_1", "b", "c"], "llm_discovered"),
            "llm_discovered_004",
        ),
        (
            dict.fromkeys(f"llm_discovered_{suffix}" for suffix in ("7x", "8\n", "٩")),
            "llm_discovered_001",
        ),
    ],
)
def test_new_entry_id_exceeds_learned_entry_count_and_max_existing_id(
    run, sources_by_id, new_id
):
    existing_entries = [
        make_kb_entry(entry_id, "Stack", 1.0, entry_source=source)
        for entry_id, source in sources_by_id.items()
    ]
    tables = {
        "kb_entries": existing_entries,
        "transfers": [transfer(1)],
        "model_calls": [make_model_call(1, 1, reply())],
    }
    assert [row[0] for row in run(upkeep.append_learned_entries, **tables)] == [new_id]
