SELECT
    txn_id,
    from_account IS NOT DISTINCT FROM to_account AS same_account,
    from_bank IS NOT DISTINCT FROM to_bank AS same_bank,
    payment_currency IS DISTINCT FROM receiving_currency AS cross_currency,
    [
        same_account AND same_bank,
        coalesce(amount_paid BETWEEN 9000 AND 9999 AND NOT same_bank, false),
        coalesce(cross_currency AND amount_paid >= 10000 AND NOT isnan(amount_paid), false),
        cross_currency
    ] AS holds
FROM transfers
