-- uses: onward_paths
SELECT DISTINCT ON (first_txn_id)
    opening.txn_id AS first_txn_id,
    opening.from_bank,
    opening.from_account,
    reached.txn_id AS closing_txn_id,
    hops,
    date_sub('second', opening.ts, reached.ts) AS elapsed_seconds,
    reached.amount_paid / opening.amount_paid AS returned_share
FROM onward_paths
WHERE reached.receiver = opening.sender
ORDER BY first_txn_id, hops
