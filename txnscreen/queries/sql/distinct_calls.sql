SELECT DISTINCT ON (call_id) *, called_at::DATE AS call_date
FROM model_calls
