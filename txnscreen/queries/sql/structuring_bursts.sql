-- uses: payments
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY sender ORDER BY ts, txn_id) + INTERVAL 24 HOURS AS after_gap
    FROM payments
    WHERE from_bank <> to_bank AND amount_paid BETWEEN 9000 AND 9999
)
SELECT
    from_bank,
    from_account,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS transfer_count,
    count(DISTINCT receiver) AS receivers
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sender ORDER BY ts) AS burst FROM marked)
GROUP BY from_bank, from_account, burst
HAVING receivers >= 3
