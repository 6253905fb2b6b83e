-- uses: distinct_calls, white_space
WITH tagged AS (
    SELECT
        *,
        string_split(trim(reply, blanks), chr(10)) AS lines,
        replace([l FOR l IN lines IF starts_with(l, 'TYPOLOGY:')][-1], 'TYPOLOGY:', '') AS named,
        replace([l FOR l IN lines IF starts_with(l, 'RISK_LEVEL:')][-1], 'RISK_LEVEL:', '') AS rated,
        replace([l FOR l IN lines IF starts_with(l, 'REASONING:')][-1], 'REASONING:', '') AS argued
    FROM (SELECT *, (SELECT characters FROM white_space) AS blanks FROM distinct_calls)
)
SELECT
    call_id,
    txn_id,
    CASE WHEN reply IS NULL THEN 'LLM_ERROR' ELSE 'LLM_ANALYZED' END AS detection_status,
    coalesce(trim(named, blanks), 'UNKNOWN') AS typology,
    coalesce(trim(rated, blanks), 'Medium') AS risk_level,
    CASE WHEN reply IS NULL THEN concat('LLM call failed: ', error_text)
        ELSE coalesce(trim(argued, blanks), '')
    END AS llm_reasoning
FROM tagged
