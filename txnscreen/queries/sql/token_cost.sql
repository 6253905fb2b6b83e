-- uses: distinct_calls
SELECT
    model_name,
    call_date,
    count(*) AS call_count,
    count(*) FILTER (token_usage.prompt_tokens IS NULL OR token_usage.completion_tokens IS NULL)
        AS unmetered_calls,
    coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(token_usage.completion_tokens), 0)::BIGINT AS completion_tokens,
    (prompt_tokens + 5 * completion_tokens) / 1e6 AS token_cost,
    call_count * 8e-4 AS flat_cost
FROM distinct_calls
GROUP BY model_name, call_date
