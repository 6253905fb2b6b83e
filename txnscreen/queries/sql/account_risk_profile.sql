-- uses: current_decisions
WITH marked AS (
    SELECT *, lower(detection_status) IS DISTINCT FROM 'clean' AS is_flagged
    FROM current_decisions
    WHERE from_bank IS NOT NULL AND from_account IS NOT NULL
),
commonest AS (
    SELECT from_bank, from_account, typology AS top_typology
    FROM marked
    WHERE is_flagged AND upper(typology) NOT IN ('', 'UNKNOWN')
    GROUP BY from_bank, from_account, typology
    QUALIFY row_number() OVER (PARTITION BY from_bank, from_account ORDER BY count(*) DESC, typology) = 1
)
SELECT
    from_bank,
    from_account,
    count(*) AS screened,
    count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_flagged AND risk_level IN ('High', 'Critical')) AS high_risk,
    top_typology,
    max(ts) FILTER (is_flagged) AS last_flagged_ts
FROM marked
LEFT JOIN commonest USING (from_bank, from_account)
GROUP BY ALL
HAVING flagged > 0
