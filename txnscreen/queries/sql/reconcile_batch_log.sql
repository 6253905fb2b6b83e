WITH logged AS (
    SELECT run_id, batch_number, count(*) AS n, arg_max(total_transactions, log_id) AS logged_total
    FROM batch_runs
    GROUP BY ALL
),
decided AS (
    SELECT run_id, batch_number, count(*) AS n, count(DISTINCT txn_id) AS transfers
    FROM transaction_results
    GROUP BY ALL
)
SELECT
    run_id,
    batch_number,
    CASE
        WHEN logged.n IS NULL THEN 'not_logged'
        WHEN logged.n > 1 THEN 'logged_twice'
        WHEN decided.n IS NULL AND logged_total <> 0 THEN 'no_results'
        WHEN decided.n <> logged_total OR transfers <> logged_total THEN 'count_differs'
    END AS finding,
    coalesce(logged.n, 0) AS log_rows,
    logged_total,
    coalesce(decided.n, 0) AS stored_rows,
    coalesce(transfers, 0) AS stored_transfers
FROM logged
FULL JOIN decided USING (run_id, batch_number)
WHERE finding IS NOT NULL
