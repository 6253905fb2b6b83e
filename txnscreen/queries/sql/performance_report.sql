SELECT
    count(*) AS batches_run,
    arg_min(knowledge_base_size, (batch_number, log_id)) AS kb_size_first,
    arg_max(knowledge_base_size, (batch_number, log_id)) AS kb_size_latest,
    arg_min(llm_pct, (batch_number, log_id)) AS llm_pct_first,
    arg_max(llm_pct, (batch_number, log_id)) AS llm_pct_latest,
    coalesce(sum(llm_unknown), 0)::BIGINT AS unknown_total,
    sum(total_transactions) * 8e-4 AS pure_llm_cost,
    sum(llm_escalated) * 8e-4 AS actual_cost,
    pure_llm_cost - actual_cost AS savings,
    CASE WHEN pure_llm_cost > 0 THEN 100 * savings / pure_llm_cost ELSE 0 END AS savings_pct
FROM (SELECT *, coalesce(1e2 * llm_escalated / nullif(total_transactions, 0), 0) AS llm_pct FROM batch_runs)
HAVING count(*) > 0
