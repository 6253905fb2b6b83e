SELECT
    *,
    {'bank': from_bank, 'account': from_account} AS sender,
    {'bank': to_bank, 'account': to_account} AS receiver
FROM transfers
WHERE ts IS NOT NULL
    AND from_bank || from_account || to_bank || to_account || payment_currency IS NOT NULL
    AND (from_bank <> to_bank OR from_account <> to_account)
    AND isfinite(amount_paid) AND amount_paid > 0
