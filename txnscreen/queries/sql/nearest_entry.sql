-- uses: nearest_entries_top5
SELECT
    txn_id,
    entry_id,
    document AS matched_doc,
    round(score, 4) AS similarity,
    CASE WHEN score >= 0.45 THEN 'RAG_MATCH' ELSE 'LLM_ESCALATION' END AS detection_status,
    CASE WHEN score >= 0.45 THEN typology END AS typology,
    CASE WHEN score >= 0.45 THEN risk_level END AS risk_level
FROM usable_vectors
LEFT JOIN (
    SELECT txn_id, entry_id, similarity AS score FROM nearest_entries_top5 WHERE match_rank = 1
) USING (txn_id)
LEFT JOIN kb_entries USING (entry_id)
