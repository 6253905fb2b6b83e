-- uses: learning_gate, transfer_text
WITH lessons AS (
    SELECT DISTINCT ON (txn_id) *
    FROM parse_replies
    JOIN learning_gate USING (call_id, txn_id)
    JOIN transfer_text USING (txn_id)
    WHERE passes
    ORDER BY txn_id, call_id
),
numbering AS (
    SELECT greatest(
        count(*) FILTER (entry_source = 'llm_discovered'),
        max(try_cast(regexp_extract(entry_id, '^llm_discovered_([0-9]+)$', 1) AS BIGINT))
    ) AS last_number
    FROM kb_entries
)
SELECT
    printf(
        'llm_discovered_%03d',
        row_number() OVER (ORDER BY call_id) + (SELECT last_number FROM numbering)
    ) AS entry_id,
    call_id,
    txn_id,
    'Typology: ' || typology || '. ' || llm_reasoning || ' Indicators: ' || transaction_text AS document,
    typology,
    risk_level,
    'llm_discovered' AS entry_source
FROM lessons
