SELECT phrase, count(result_id) AS result_count
FROM (SELECT unnest(['Self-transfer', 'Structuring', 'Cross-currency', 'Cross-currency large']) AS phrase)
LEFT JOIN transaction_results ON contains(rule_triggered, phrase)
GROUP BY phrase
