-- uses: payments
SELECT
    from_bank,
    from_account,
    ts::DATE AS pay_date,
    count(DISTINCT receiver) AS receivers,
    count(DISTINCT to_bank) AS receiver_banks,
    count(*) AS transfer_count
FROM payments
GROUP BY ALL
HAVING receivers >= 5 AND receiver_banks >= 2
