-- uses: nearest_typology, assign_batches
WITH settings AS (
    SELECT threshold_pct, unnest([15, 29, 50]) AS call_limit
    FROM (SELECT unnest([30, 35, 40, 45, 50, 55, 60]) AS threshold_pct)
),
per_batch AS (
    SELECT
        threshold_pct,
        batch_number,
        count(*) FILTER (score >= threshold_pct / 100 - 1e-12) AS matches,
        count(*) - matches AS weak
    FROM (SELECT *, unnest([30, 35, 40, 45, 50, 55, 60]) AS threshold_pct FROM nearest_typology)
    JOIN assign_batches USING (txn_id)
    GROUP BY threshold_pct, batch_number
)
SELECT
    threshold_pct,
    call_limit,
    coalesce(sum(matches), 0)::BIGINT AS match_count,
    coalesce(sum(weak), 0)::BIGINT AS escalated,
    sum(least(coalesce(weak, 0), call_limit))::BIGINT AS llm_calls,
    escalated - llm_calls AS over_cap,
    llm_calls * 8e-4 AS actual_cost
FROM settings
LEFT JOIN per_batch USING (threshold_pct)
GROUP BY threshold_pct, call_limit
