-- uses: payments
SELECT
    to_bank,
    to_account,
    payment_currency,
    count(DISTINCT sender) AS senders,
    count(*) AS transfer_count,
    sum(amount_paid) AS total_paid,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM payments
WHERE amount_paid < 1000
GROUP BY ALL
HAVING senders >= 10 AND last_ts >= first_ts + INTERVAL 336 HOURS AND round(total_paid, 2) >= 10000
