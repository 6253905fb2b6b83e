SELECT
    count(*) AS total,
    count(*) FILTER (lower(detection_status) = 'clean') AS clean,
    total - clean AS flagged,
    coalesce(sum(escalated_to_llm), 0)::BIGINT AS escalated
FROM transaction_results
