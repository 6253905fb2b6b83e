-- uses: parse_replies
SELECT
    call_id,
    txn_id,
    CASE
        WHEN detection_status = 'LLM_ERROR' THEN 'failed'
        WHEN upper(typology) = 'UNKNOWN' THEN 'unknown'
        WHEN typology = '' THEN 'no_typology'
        WHEN llm_reasoning = '' THEN 'no_reasoning'
        ELSE 'usable'
    END AS outcome,
    outcome = 'usable' AS passes
FROM parse_replies
