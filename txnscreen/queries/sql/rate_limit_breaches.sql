-- uses: distinct_calls
SELECT call_id, model_name, called_at, count(*) OVER last_minute AS calls_in_minute
FROM distinct_calls
WINDOW last_minute AS (
    PARTITION BY model_name ORDER BY epoch_us(called_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
)
QUALIFY calls_in_minute > 30
