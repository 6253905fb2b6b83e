-- uses: payments
SELECT
    i.from_bank AS origin_bank,
    i.from_account AS origin_account,
    o.to_bank AS collector_bank,
    o.to_account AS collector_account,
    count(DISTINCT i.receiver) AS helpers,
    min(i.ts) AS first_ts,
    max(o.ts) AS last_ts
FROM payments AS i
JOIN payments AS o ON o.sender = i.receiver AND o.ts > i.ts AND o.ts <= i.ts + INTERVAL 72 HOURS
WHERE i.sender <> o.receiver
GROUP BY ALL
HAVING helpers >= 3
