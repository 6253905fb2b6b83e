-- uses: onward_paths, money_cycles
SELECT
    opening.txn_id AS first_txn_id,
    reached.txn_id AS last_txn_id,
    hops,
    opening.ts AS first_ts,
    reached.ts AS last_ts,
    opening.amount_paid AS first_paid,
    reached.amount_paid AS last_paid
FROM onward_paths
WHERE hops >= 3
    AND opening.txn_id NOT IN (SELECT onward_txn_id FROM onward_transfers)
    AND reached.txn_id NOT IN (SELECT txn_id FROM onward_transfers)
    AND opening.txn_id NOT IN (SELECT first_txn_id FROM money_cycles)
