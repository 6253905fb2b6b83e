SELECT txn_id, min(txn_id) OVER payment AS original_txn_id, count(*) OVER payment AS copies
FROM transfers
WHERE ts IS NOT NULL AND amount_paid IS NOT NULL
    AND from_bank || from_account || to_bank || to_account IS NOT NULL
WINDOW payment AS (
    PARTITION BY
        ts, from_bank, from_account, to_bank, to_account, amount_paid, payment_currency, amount_received,
        receiving_currency, payment_format
)
QUALIFY txn_id <> original_txn_id
