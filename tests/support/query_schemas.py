"""Expected output schema of each built-in query, as a DDL string."""

QUERY_SCHEMAS = {
    "account_risk_profile": """
        from_bank string, from_account string, screened bigint, flagged bigint, high_risk bigint,
        top_typology string, last_flagged_ts timestamp_ntz
    """,
    "append_learned_entries": """
        entry_id string, call_id bigint, txn_id bigint, document string, typology string, risk_level string,
        entry_source string
    """,
    "assign_batches": "txn_id bigint, row_no bigint, batch_number bigint",
    "audit_decisions": "result_id bigint, txn_id bigint, reason string",
    "bank_corridors": """
        from_bank string, to_bank string, payment_currency string, transfer_count bigint, flagged bigint,
        flagged_pct double, flagged_paid double
    """,
    "batch_trend": """
        log_id bigint, run_id bigint, batch_number bigint, knowledge_base_size int, llm_pct double,
        rag_pct double, actual_cost double, pure_llm_cost double
    """,
    "build_prompts": "txn_id bigint, transaction_text string, similarity double, prompt string",
    "changed_decisions": """
        txn_id bigint, times_stored bigint, first_status string, first_typology string,
        first_risk_level string, latest_status string, latest_typology string, latest_risk_level string,
        cleared boolean
    """,
    "cluster_novel_transfers": "txn_id bigint, cluster_no int, distance_sq double, is_example boolean",
    "cumulative_savings": """
        log_id bigint, run_timestamp timestamp_ntz, transfers_so_far bigint, calls_so_far bigint,
        cost_so_far double, savings_so_far double, savings_pct double
    """,
    "decision_evidence": """
        txn_id bigint, detection_status string, typology string, rule_triggered string,
        transaction_text string, entry_id string, matched_doc string, learned_from bigint, raw_response string
    """,
    "detection_quality": """
        route string, transfer_count bigint, labelled bigint, laundering bigint, hit_rate double,
        recall_share double
    """,
    "embed_word_counts": "txn_id bigint, words array<string>, word_counts array<int>, vector_norm double",
    "entry_payoff": """
        entry_id string, typology string, risk_level string, match_count bigint, rescued bigint,
        first_txn_id bigint, last_txn_id bigint
    """,
    "entry_usage": """
        entry_id string, typology string, entry_source string, nearest_count bigint, match_count bigint,
        mean_similarity double
    """,
    "escalated_reasoning": "result_id bigint, txn_id bigint, detection_status string, reasoning string",
    "escalation_cap": "txn_id bigint, batch_number bigint, escalation_no int, llm_called boolean",
    "explorer_counts": "filter_id bigint, shown bigint, shown_escalated bigint, total bigint",
    "explorer_report": """
        result_id bigint, ts timestamp_ntz, from_bank string, from_account string, to_bank string,
        to_account string, amount_paid double, payment_currency string, payment_format string,
        detection_status string, risk_level string, typology string, similarity double,
        rule_triggered string, escalated_to_llm int
    """,
    "fan_in_peaks": """
        to_bank string, to_account string, peak_end timestamp_ntz, senders bigint, sender_banks bigint,
        transfer_count bigint
    """,
    "fan_out_days": """
        from_bank string, from_account string, pay_date date, receivers bigint, receiver_banks bigint,
        transfer_count bigint
    """,
    "feed_rejects": "line_id bigint, file_name string, reason string, line_text string",
    "filter_options": "column_name string, option_value string, list_order int",
    "flagged_accounts_approx": "typology string, period_label string, alert_count bigint, senders bigint",
    "flagged_networks": """
        bank string, account string, network_bank string, network_account string, network_size bigint
    """,
    "knowledge_base_after_run": """
        entry_id string, document string, typology string, risk_level string, entry_source string,
        learned_from bigint
    """,
    "knowledge_gaps": """
        payment_format string, pay_date date, undecided bigint, weak bigint, mean_similarity double,
        weak_pct double
    """,
    "learn_laundering_score": "txn_id bigint, held_out boolean, score double",
    "learn_typology": "txn_id bigint, label string, held_out boolean, predicted string",
    "learning_gain": """
        batch_number bigint, calls_frozen bigint, calls_learning bigint, newly_matched bigint,
        saved_so_far double
    """,
    "learning_gate": "call_id bigint, txn_id bigint, outcome string, passes boolean",
    "load_knowledge_base": """
        entry_id string, document string, typology string, risk_level string, entry_source string
    """,
    "match_agreement": """
        threshold_pct int, match_count bigint, same_typology bigint, same_risk_level bigint,
        agreement_pct double
    """,
    "match_typologies": """
        txn_id bigint, entry_id string, similarity double, detection_status string, typology string,
        risk_level string, escalated_to_llm int
    """,
    "merge_decisions": """
        txn_id bigint, merge_action string, detection_status string, typology string, risk_level string,
        similarity double, rule_triggered string, escalated_to_llm int, llm_reasoning string
    """,
    "model_outages": """
        model_name string, first_call_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
        failed_calls bigint, transfers bigint, first_error string
    """,
    "money_cycles": """
        first_txn_id bigint, from_bank string, from_account string, closing_txn_id bigint, hops int,
        elapsed_seconds bigint, returned_share double
    """,
    "nearest_entries_top5": """
        txn_id bigint, match_rank int, entry_id string, typology string, similarity double
    """,
    "nearest_entry": """
        txn_id bigint, entry_id string, matched_doc string, similarity double, detection_status string,
        typology string, risk_level string
    """,
    "nearest_entry_approx": "txn_id bigint, entry_id string, similarity double, is_match boolean",
    "nearest_entry_as_of": """
        txn_id bigint, entry_id string, similarity double, is_match boolean, visible_entries bigint
    """,
    "normalize_headers": "file_name string, field_no int, raw_name string, column_name string",
    "onward_transfers": "txn_id bigint, onward_txn_id bigint, wait_seconds bigint, passed_share double",
    "overview_report": "total bigint, clean bigint, flagged bigint, escalated bigint",
    "parse_replies": """
        call_id bigint, txn_id bigint, detection_status string, typology string, risk_level string,
        llm_reasoning string
    """,
    "performance_report": """
        batches_run bigint, kb_size_first int, kb_size_latest int, llm_pct_first double,
        llm_pct_latest double, unknown_total bigint, pure_llm_cost double, actual_cost double,
        savings double, savings_pct double
    """,
    "preview_feed": """
        file_name string, row_no int, column_names array<string>, column_count int, txn_id bigint,
        ts timestamp_ntz, from_bank string, from_account string, to_bank string, to_account string,
        amount_received double, receiving_currency string, amount_paid double, payment_currency string,
        payment_format string, is_laundering int
    """,
    "quota_fallback": """
        call_date date, tier string, call_count bigint, tokens bigint, first_called_at timestamp_ntz
    """,
    "rapid_cycles": "first_txn_id bigint, closing_txn_id bigint, hops int, elapsed_seconds bigint",
    "rate_limit_breaches": """
        call_id bigint, model_name string, called_at timestamp_ntz, calls_in_minute bigint
    """,
    "recent_alerts_by_badge": """
        badge string, recency_rank int, result_id bigint, txn_id bigint, ts timestamp_ntz, typology string,
        risk_level string
    """,
    "reconcile_batch_log": """
        run_id bigint, batch_number bigint, finding string, log_rows bigint, logged_total int,
        stored_rows bigint, stored_transfers bigint
    """,
    "redundant_entries": """
        entry_id string, typology string, older_entry_id string, older_typology string, similarity double,
        conflicts boolean, match_count bigint
    """,
    "rematch_backlog": """
        result_id bigint, txn_id bigint, outcome string, entry_id string, similarity double,
        typology string, risk_level string
    """,
    "reply_quality": """
        model_name string, call_date date, call_count bigint, failed_count bigint, unknown_count bigint,
        usable_count bigint, off_menu_count bigint, bad_risk_count bigint
    """,
    "rerun_screening": """
        run_no int, batch_number bigint, total_transactions bigint, rag_resolved bigint,
        llm_escalated bigint, llm_unknown bigint, knowledge_base_size bigint
    """,
    "resent_transfers": "txn_id bigint, original_txn_id bigint, copies bigint",
    "reset_store": "store_name string, rows_before bigint, rows_after bigint",
    "resolution_split": "run_id bigint, route string, result_count bigint, pct double",
    "retract_entries": """
        txn_id bigint, withdrawn_entry_id string, reason string, entry_id string, similarity double,
        detection_status string, typology string, risk_level string
    """,
    "retry_failed_calls": """
        result_id bigint, txn_id bigint, repaired boolean, call_id bigint, detection_status string,
        typology string, risk_level string, llm_reasoning string
    """,
    "risk_distribution": "risk_level string, level_order int, result_count bigint, pct double",
    "rule_blind_spots": """
        blind_spot string, transfer_count bigint, labelled bigint, laundering bigint, hit_rate double
    """,
    "rule_cascade": """
        txn_id bigint, same_account boolean, same_bank boolean, cross_currency boolean, rule_no int,
        detection_status string, typology string, risk_level string, rule_triggered string
    """,
    "rule_overlap": "rule_no int, winning_rule_no int, transfer_count bigint",
    "rule_trigger_counts": "phrase string, result_count bigint",
    "scatter_gather": """
        origin_bank string, origin_account string, collector_bank string, collector_account string,
        helpers bigint, first_ts timestamp_ntz, last_ts timestamp_ntz
    """,
    "screen_batch_learning": """
        txn_id bigint, batch_number bigint, detection_status string, typology string, risk_level string,
        similarity double, rule_triggered string, escalated_to_llm int, llm_reasoning string
    """,
    "screen_first_batches": """
        txn_id bigint, batch_number bigint, detection_status string, typology string, risk_level string,
        similarity double, rule_triggered string, escalated_to_llm int, llm_reasoning string
    """,
    "screen_frozen": """
        txn_id bigint, batch_number bigint, detection_status string, typology string, risk_level string,
        similarity double, rule_triggered string, escalated_to_llm int, llm_reasoning string
    """,
    "screen_next_batch": """
        txn_id bigint, batch_number bigint, detection_status string, typology string, risk_level string,
        similarity double, rule_triggered string, escalated_to_llm int, llm_reasoning string
    """,
    "screen_transfers": """
        txn_id bigint, batch_number bigint, detection_status string, typology string, risk_level string,
        similarity double, rule_triggered string, escalated_to_llm int, llm_reasoning string
    """,
    "screening_batch_log": """
        batch_number bigint, total_transactions bigint, rag_resolved bigint, llm_escalated bigint,
        llm_unknown bigint, knowledge_base_size bigint
    """,
    "screening_summary": """
        total bigint, rag_matches bigint, llm_analyzed bigint, clean bigint, high_risk bigint
    """,
    "selection_reasoning": """
        filter_id bigint, result_id bigint, txn_id bigint, detection_status string, reasoning string
    """,
    "similar_cases_approx": "txn_id bigint, match_rank int, case_txn_id bigint, similarity double",
    "similarity_quantiles_approx": """
        detection_status string, quantile_pct int, result_count bigint, similarity double
    """,
    "slow_aggregation": """
        to_bank string, to_account string, payment_currency string, senders bigint, transfer_count bigint,
        total_paid double, first_ts timestamp_ntz, last_ts timestamp_ntz
    """,
    "stack_chains": """
        first_txn_id bigint, last_txn_id bigint, hops int, first_ts timestamp_ntz, last_ts timestamp_ntz,
        first_paid double, last_paid double
    """,
    "structuring_bursts": """
        from_bank string, from_account string, first_ts timestamp_ntz, last_ts timestamp_ntz,
        transfer_count bigint, receivers bigint
    """,
    "threshold_sweep": """
        threshold_pct int, call_limit int, match_count bigint, escalated bigint, llm_calls bigint,
        over_cap bigint, actual_cost double
    """,
    "token_cost": """
        model_name string, call_date date, call_count bigint, unmetered_calls bigint, prompt_tokens bigint,
        completion_tokens bigint, token_cost double, flat_cost double
    """,
    "transfer_text": "txn_id bigint, transaction_text string",
    "typology_counts": "typology string, result_count bigint, list_order int",
    "typology_watchlist": """
        bank string, account string, finding_count bigint, typology_names array<string>, risk_level string,
        rule_flagged boolean
    """,
    "vector_learning": """
        txn_id bigint, batch_number bigint, detection_status string, typology string, similarity double,
        learned boolean
    """,
}
