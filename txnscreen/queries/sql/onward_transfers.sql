-- uses: payments
SELECT DISTINCT ON (i.txn_id)
    i.txn_id,
    o.txn_id AS onward_txn_id,
    date_sub('second', i.ts, o.ts) AS wait_seconds,
    o.amount_paid / i.amount_paid AS passed_share
FROM payments AS i
JOIN payments AS o
    ON o.sender = i.receiver
    AND o.payment_currency = i.payment_currency
    AND o.ts > i.ts AND o.ts <= i.ts + INTERVAL 72 HOURS
    AND o.amount_paid BETWEEN 9e-1 * i.amount_paid AND i.amount_paid
ORDER BY i.txn_id, o.ts, o.txn_id
