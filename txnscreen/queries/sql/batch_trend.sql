SELECT
    log_id, run_id, batch_number, knowledge_base_size,
    1e2 * llm_escalated / nullif(total_transactions, 0) AS llm_pct,
    1e2 * rag_resolved / nullif(total_transactions, 0) AS rag_pct,
    llm_escalated * 8e-4 AS actual_cost,
    total_transactions * 8e-4 AS pure_llm_cost
FROM batch_runs
