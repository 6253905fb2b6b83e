"""Tests for report behaviour outside the SQL comparison: parameters, published tables and estimates."""

import bisect
import math
from collections import defaultdict

import pytest

from tests.support import by_hand
from tests.support.duck import query_duckdb_rows
from tests.support.rows import (
    as_dicts,
    assert_same_rows,
    frame,
    get_query_plan,
    stored_rows,
    values,
)
from txnscreen.queries import reports
from txnscreen.reports import explorer, performance, publish
from txnscreen.sources.parquet_table import ParquetTable
from txnscreen.sources.tables import read_table


def test_overview_publishes_three_tables(spark, awkward_dir, tmp_path):
    totals_df = publish.publish_overview(
        read_table(spark, awkward_dir, "transaction_results"), str(tmp_path)
    )
    assert values(totals_df, "store_is_empty") == [False]
    for name in ("risk_distribution", "typology_counts"):
        assert_same_rows(
            ParquetTable(spark, f"{tmp_path}/{name}").read(),
            query_duckdb_rows(name, awkward_dir),
        )


def test_store_without_runs_is_reported_as_empty(spark, store, tmp_path):
    totals_df = publish.publish_overview(store.results.read(), str(tmp_path))
    assert values(totals_df, "total", "store_is_empty") == [(0, True)]
    assert reports.performance_report(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("price", [0.00009, 0.051, math.nan])
def test_rejects_out_of_range_price(price):
    with pytest.raises(ValueError, match="price"):
        performance.Pricing(price)


@pytest.mark.parametrize(("model_only", "displayed"), [(False, 1.0), (True, 10.0)])
def test_model_only_flag_affects_only_displayed_cost(spark, model_only, displayed):
    log_df = frame(
        spark, "batch_runs", [{"total_transactions": 200, "llm_escalated": 20}]
    )
    trend_df = performance.batch_trend(log_df, performance.Pricing(0.05, model_only))
    assert values(trend_df, "actual_cost", "pure_llm_cost", "displayed_cost") == [
        (1.0, 10.0, displayed)
    ]


def test_unknown_total_is_zero_for_legacy_log_schema(spark, awkward_dir):
    legacy_log_df = read_table(spark, awkward_dir, "batch_runs").drop("llm_unknown")
    assert values(performance.totals(legacy_log_df), "unknown_total") == [0]


def test_unknowns_per_run_counts_legacy_rows_separately(spark):
    rows = [
        {"run_id": run_id, "total_transactions": 5, "llm_unknown": unknown_count}
        for run_id, unknown_count in ((1, None), (2, None), (2, 3))
    ]
    totals_df = performance.unknowns_per_run(frame(spark, "batch_runs", rows))
    assert values(totals_df, *totals_df.columns) == [(1, 1, 1, 5, 0), (2, 2, 1, 10, 3)]


def test_explorer_combines_filters_and_omits_missing_columns(spark, awkward_dir):
    legacy_df = read_table(spark, awkward_dir, "transaction_results").drop("similarity")

    filtered_df = explorer.filter_decisions(
        legacy_df, explorer.Selection(typology_names=["Cycle", ""], llm_only=True)
    )

    source_rows = stored_rows(awkward_dir, "transaction_results")
    assert_same_rows(
        filtered_df,
        [
            row
            for row in source_rows
            if row["typology"] in ("Cycle", "") and row["escalated_to_llm"] == 1
        ],
    )
    assert len(filtered_df.columns) == 14
    assert "In(typology" in get_query_plan(filtered_df)


def test_reasoning_can_be_looked_up_by_id(spark):
    rows = [{"result_id": result_id, "escalated_to_llm": 1} for result_id in (0, 1)]
    reasoning_df = explorer.escalated_reasoning(
        frame(spark, "transaction_results", rows), result_id=0
    )
    assert values(reasoning_df, "result_id", "reasoning") == [
        (0, "No reasoning recorded.")
    ]


@pytest.mark.parametrize(
    "query", [reports.recent_alerts_by_badge, reports.account_risk_profile]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    plan = get_query_plan(query(spark, awkward_dir))
    assert "WindowGroupLimit" in plan
    assert ", Partial" in plan


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    scores = defaultdict(list)
    for row in stored_rows(data_dir, "transaction_results"):
        has_finite_score = row["similarity"] is not None and math.isfinite(
            row["similarity"]
        )
        if (
            has_finite_score
            and row["rule_triggered"] is None
            and row["detection_status"] is not None
        ):
            bisect.insort(scores[row["detection_status"].upper()], row["similarity"])

    quantiles = as_dicts(reports.similarity_quantiles_approx(spark, data_dir))

    expected = [
        (status, pct, len(scores[status]))
        for status in sorted(scores)
        for pct in (5, 25, 50, 75, 95)
    ]
    assert (
        values(quantiles, "detection_status", "quantile_pct", "result_count")
        == expected
    )
    for row in quantiles:
        ranks = [
            rank
            for rank, score in enumerate(scores[row["detection_status"]], 1)
            if score == row["similarity"]
        ]
        target_rank = row["result_count"] * row["quantile_pct"] / 100
        assert (
            min(abs(rank - target_rank) for rank in ranks)
            <= 0.01 * row["result_count"] + 1
        )


def test_distinct_sender_estimates_are_within_five_percent(spark, data_dir):
    senders = defaultdict(list)
    for row in stored_rows(data_dir, "transfers"):
        decision = by_hand.rule_decision(row)
        sender = (row["from_bank"], row["from_account"])
        if (
            decision
            and decision["detection_status"] != "CLEAN"
            and None not in (row["ts"], *sender)
        ):
            for period in (str(row["ts"].date()), "all"):
                senders[decision["typology"], period].append(sender)

    estimates = values(
        reports.flagged_accounts_approx(spark, data_dir),
        "typology",
        "period_label",
        "alert_count",
        "senders",
    )

    assert [row[:3] for row in estimates] == sorted(
        (*key, len(alerts)) for key, alerts in senders.items()
    )
    for typology_name, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(senders[typology_name, period])), rel=0.05, abs=2
        )


def test_reasoning_is_published_for_each_matching_filter(spark, tmp_path):
    # The reasoning text is synthetic.
    decisions = [("High", 1, " "), (None, 1, ""), ("Low", 0, "Matched.")]
    results = [
        {
            "result_id": result_id,
            "risk_level": level,
            "escalated_to_llm": escalated,
            "llm_reasoning": text,
        }
        for result_id, (level, escalated, text) in enumerate(decisions)
    ]
    risk_filters = [[], ["High", "High", None], [None], ["Low"]]
    selections = [
        {"filter_id": filter_id, "risk_levels": levels}
        for filter_id, levels in enumerate(risk_filters)
    ]
    input_dfs = frame(spark, "transaction_results", results), frame(
        spark, "explorer_filters", selections
    )

    reasoning_df = publish.publish_reasoning(*input_dfs, str(tmp_path))

    actual = values(reasoning_df, "filter_id", "result_id", "reasoning")
    assert actual == [(0, 0, " "), (0, 1, "No reasoning recorded."), (1, 0, " ")]
    no_escalations_df = ParquetTable(
        spark, f"{tmp_path}/selections_without_escalations"
    ).read()
    assert values(no_escalations_df, "filter_id") == [2, 3]
