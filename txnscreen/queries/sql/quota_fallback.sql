-- uses: distinct_calls
WITH metered AS (
    SELECT
        *,
        coalesce(token_usage.prompt_tokens, 0)::BIGINT + coalesce(token_usage.completion_tokens, 0) AS spent,
        sum(spent) OVER (PARTITION BY call_date ORDER BY called_at, call_id) AS used
    FROM distinct_calls
)
SELECT
    call_date,
    CASE WHEN used <= 100000 THEN 'primary' WHEN used <= 600000 THEN 'fallback' ELSE 'deferred' END AS tier,
    count(*) AS call_count,
    sum(spent)::BIGINT AS tokens,
    min(called_at) AS first_called_at
FROM metered
GROUP BY ALL
