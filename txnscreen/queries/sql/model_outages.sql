-- uses: distinct_calls
SELECT
    model_name,
    first(call_id ORDER BY called_at, call_id) AS first_call_id,
    min(called_at) AS started_at,
    max(called_at) AS ended_at,
    count(*) AS failed_calls,
    count(DISTINCT txn_id) AS transfers,
    first(error_text ORDER BY called_at, call_id) AS first_error
FROM (
    SELECT *, count(reply) OVER (PARTITION BY model_name ORDER BY called_at, call_id) AS answers_before
    FROM distinct_calls
)
WHERE reply IS NULL
GROUP BY model_name, answers_before
HAVING failed_calls >= 5
