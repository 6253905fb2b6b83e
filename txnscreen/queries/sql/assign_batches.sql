SELECT txn_id, row_no, (row_no - 1) // 200 + 1 AS batch_number
FROM (SELECT txn_id, row_number() OVER (ORDER BY txn_id) AS row_no FROM transfers)
