SELECT
    risk_level,
    list_position(['Critical', 'High', 'Medium', 'Low'], risk_level) AS level_order,
    count(*) AS result_count,
    100 * result_count / (SELECT count(*) FROM transaction_results) AS pct
FROM transaction_results
WHERE risk_level IN ('Critical', 'High', 'Medium', 'Low')
GROUP BY risk_level
