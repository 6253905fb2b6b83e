-- uses: learning_gate
SELECT
    model_name,
    call_date,
    count(*) AS call_count,
    count(*) FILTER (outcome = 'failed') AS failed_count,
    count(*) FILTER (outcome = 'unknown') AS unknown_count,
    count(*) FILTER (passes) AS usable_count,
    count(*) FILTER (passes AND typology NOT IN (SELECT typology FROM typologies)) AS off_menu_count,
    count(*) FILTER (outcome <> 'failed' AND risk_level NOT IN ('Low', 'Medium', 'High', 'Critical'))
        AS bad_risk_count
FROM distinct_calls
JOIN parse_replies USING (call_id)
JOIN learning_gate USING (call_id)
GROUP BY model_name, call_date
