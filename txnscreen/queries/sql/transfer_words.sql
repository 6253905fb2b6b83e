-- uses: transfer_text
SELECT txn_id, lower(token) AS word, count(*) AS n
FROM (SELECT txn_id, unnest(regexp_extract_all(transaction_text, '[A-Za-z0-9]+')) AS token FROM transfer_text)
GROUP BY ALL
