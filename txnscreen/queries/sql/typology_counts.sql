SELECT
    typology,
    count(*) AS result_count,
    (row_number() OVER (ORDER BY count(*) DESC, typology))::INTEGER AS list_order
FROM transaction_results
WHERE typology <> ''
GROUP BY typology
