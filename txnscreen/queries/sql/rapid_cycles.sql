-- uses: payments
WITH RECURSIVE walk AS (
    SELECT
        txn_id AS first_txn_id, ts AS first_ts, [sender] AS senders,
        txn_id, ts, receiver, amount_paid, payment_currency
    FROM payments
    UNION ALL
    SELECT
        first_txn_id, first_ts, list_append(senders, p.sender),
        p.txn_id, p.ts, p.receiver, p.amount_paid, p.payment_currency
    FROM walk AS w
    JOIN payments AS p
        ON p.sender = w.receiver AND p.amount_paid = w.amount_paid AND p.payment_currency = w.payment_currency
    WHERE p.ts > w.ts AND p.ts <= first_ts + INTERVAL 24 HOURS
        AND len(senders) < 4 AND NOT list_contains(senders, p.sender)
)
SELECT DISTINCT ON (first_txn_id)
    first_txn_id,
    txn_id AS closing_txn_id,
    len(senders)::INTEGER AS hops,
    date_sub('second', first_ts, ts) AS elapsed_seconds
FROM walk
WHERE receiver = senders[1]
ORDER BY first_txn_id, ts, txn_id, hops
