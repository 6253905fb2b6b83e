SELECT DISTINCT ON (txn_id) *
FROM transaction_results
ORDER BY txn_id, result_id DESC
