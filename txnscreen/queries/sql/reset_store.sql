SELECT 'transaction_results' AS store_name, count(*) AS rows_before, 0::BIGINT AS rows_after
FROM transaction_results
UNION ALL
SELECT 'batch_runs', count(*), 0 FROM batch_runs
UNION ALL
SELECT 'knowledge_base', count(*), (SELECT count(*) FROM typologies) FROM kb_entries
