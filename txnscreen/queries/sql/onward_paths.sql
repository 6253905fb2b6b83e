-- uses: onward_transfers
WITH RECURSIVE walk (first_txn_id, txn_id, hops) AS (
    SELECT txn_id, onward_txn_id, 2 FROM onward_transfers
    UNION ALL
    SELECT first_txn_id, onward_txn_id, hops + 1 FROM walk JOIN onward_transfers USING (txn_id)
)
SELECT hops, opening, reached
FROM walk
JOIN payments AS opening ON opening.txn_id = walk.first_txn_id
JOIN payments AS reached ON reached.txn_id = walk.txn_id
