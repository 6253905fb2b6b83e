-- uses: rule_cascade
SELECT
    from_bank,
    to_bank,
    payment_currency,
    count(*) AS transfer_count,
    count(*) FILTER (rule_no > 1) AS flagged,
    100 * flagged / transfer_count AS flagged_pct,
    coalesce(sum(amount_paid) FILTER (rule_no > 1 AND isfinite(amount_paid) AND amount_paid > 0), 0)
        AS flagged_paid
FROM transfers
JOIN rule_cascade USING (txn_id)
WHERE from_bank IS NOT NULL AND to_bank IS NOT NULL AND payment_currency IS NOT NULL
GROUP BY from_bank, to_bank, payment_currency
HAVING flagged > 0
