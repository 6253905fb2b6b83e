SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY option_value))::INTEGER AS list_order
FROM (
    SELECT 'risk_level' AS column_name, risk_level AS option_value FROM transaction_results
    UNION SELECT 'detection_status', detection_status FROM transaction_results
    UNION SELECT 'typology', typology FROM transaction_results
)
WHERE option_value IS NOT NULL
