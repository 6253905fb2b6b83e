-- uses: nearest_entries_top5, learning_gate
WITH answers AS (
    SELECT DISTINCT ON (txn_id) txn_id, typology, risk_level
    FROM parse_replies
    JOIN learning_gate USING (call_id, txn_id)
    WHERE passes
    ORDER BY txn_id, call_id
)
SELECT
    pct::INTEGER AS threshold_pct,
    count(*) AS match_count,
    count(*) FILTER (e.typology = a.typology) AS same_typology,
    count(*) FILTER (e.risk_level = a.risk_level) AS same_risk_level,
    100 * same_typology / match_count AS agreement_pct
FROM nearest_entries_top5
JOIN kb_entries AS e USING (entry_id)
JOIN answers AS a USING (txn_id)
JOIN range(5, 100, 5) AS thresholds (pct) ON similarity >= pct / 100 - 1e-12
WHERE match_rank = 1
GROUP BY pct
