-- uses: rule_cascade, white_space
SELECT
    CASE
        WHEN rule_no IS NULL AND amount_paid BETWEEN 9000 AND 9999 THEN 'structuring_within_one_bank'
        WHEN rule_no IS NULL AND amount_paid > 9999 AND amount_paid < 10000 THEN 'between_band_and_threshold'
        WHEN rule_no IN (3, 4)
            AND lower(trim(payment_currency, blanks)) = lower(trim(receiving_currency, blanks))
            THEN 'one_currency_spelled_twice'
    END AS blind_spot,
    count(*) AS transfer_count,
    count(*) FILTER (is_laundering IN (0, 1)) AS labelled,
    count(*) FILTER (is_laundering = 1) AS laundering,
    laundering / nullif(labelled, 0) AS hit_rate
FROM (SELECT *, (SELECT characters FROM white_space) AS blanks FROM transfers)
JOIN rule_cascade USING (txn_id)
WHERE blind_spot IS NOT NULL
GROUP BY blind_spot
