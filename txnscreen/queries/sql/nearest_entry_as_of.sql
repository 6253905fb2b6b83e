-- uses: entry_scores
SELECT
    txn_id,
    entry_id,
    similarity,
    coalesce(similarity >= 0.45, false) AS is_match,
    coalesce(entries, 0) AS visible_entries
FROM usable_vectors
LEFT JOIN (
    SELECT
        txn_id,
        arg_min(entry_id, (-score, entry_id)) AS entry_id,
        max(score) AS similarity,
        count(*) AS entries
    FROM entry_scores
    WHERE visible
    GROUP BY txn_id
) USING (txn_id)
