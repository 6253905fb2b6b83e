SELECT
    txn_id,
    concat(
        'Transaction from bank ', coalesce(from_bank, 'nan'), ' to bank ', coalesce(to_bank, 'nan'), '. ',
        'Payment format: ', coalesce(payment_format, 'nan'), '. ',
        'Amount paid: ', CASE WHEN NOT isnan(amount_paid) THEN amount_paid::VARCHAR ELSE 'nan' END,
        ' ', coalesce(payment_currency, 'nan'), '. ',
        CASE WHEN (payment_currency = receiving_currency) IS NOT TRUE THEN
            'Cross-currency transaction from ' || coalesce(payment_currency, 'nan')
            || ' to ' || coalesce(receiving_currency, 'nan') || '. '
        END,
        CASE WHEN from_account = to_account THEN
            'Source and destination account are identical, possible self-transfer or reinvestment. '
        END,
        CASE WHEN from_bank = to_bank THEN 'Transaction within the same bank. '
            ELSE 'Transaction across different banks. '
        END,
        CASE WHEN amount_paid BETWEEN 9000 AND 9999 THEN
            'Amount is just below reporting threshold, possible structuring behavior. '
        END,
        CASE WHEN amount_paid >= 10000 AND NOT isnan(amount_paid) THEN
            'Large amount transaction above reporting threshold. '
        END
    ) AS transaction_text
FROM transfers
