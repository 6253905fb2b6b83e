SELECT
    *,
    calls_so_far * 8e-4 AS cost_so_far,
    (transfers_so_far - calls_so_far) * 8e-4 AS savings_so_far,
    CASE WHEN transfers_so_far > 0 THEN 100 * (transfers_so_far - calls_so_far) / transfers_so_far ELSE 0 END
        AS savings_pct
FROM (
    SELECT
        log_id,
        run_timestamp,
        (sum(total_transactions) OVER so_far)::BIGINT AS transfers_so_far,
        (sum(llm_escalated) OVER so_far)::BIGINT AS calls_so_far
    FROM batch_runs
    WINDOW so_far AS (ORDER BY run_timestamp, log_id)
)
