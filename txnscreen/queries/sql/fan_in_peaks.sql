-- uses: payments
SELECT
    to_bank,
    to_account,
    peak_end,
    count(DISTINCT sender) AS senders,
    count(DISTINCT from_bank) AS sender_banks,
    count(*) AS transfer_count
FROM (SELECT DISTINCT to_bank, to_account, ts AS peak_end FROM payments)
JOIN payments USING (to_bank, to_account)
WHERE ts > peak_end - INTERVAL 24 HOURS AND ts <= peak_end
GROUP BY to_bank, to_account, peak_end
HAVING senders >= 5
QUALIFY row_number() OVER (PARTITION BY to_bank, to_account ORDER BY senders DESC, peak_end) = 1
