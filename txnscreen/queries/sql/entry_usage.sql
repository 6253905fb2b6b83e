-- uses: nearest_entries_top5
SELECT
    e.entry_id,
    e.typology,
    entry_source,
    count(txn_id) AS nearest_count,
    count(*) FILTER (similarity >= 0.45) AS match_count,
    avg(similarity) FILTER (similarity >= 0.45) AS mean_similarity
FROM kb_entries AS e
LEFT JOIN nearest_entries_top5 AS n ON n.entry_id = e.entry_id AND match_rank = 1
GROUP BY ALL
