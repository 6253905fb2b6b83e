-- uses: rule_cascade, transfer_words, load_knowledge_base
WITH entry_words AS (
    SELECT entry_id, lower(token) AS word, count(*) AS n
    FROM (
        SELECT entry_id, unnest(regexp_extract_all(document, '[A-Za-z0-9]+')) AS token
        FROM load_knowledge_base
    )
    GROUP BY ALL
),
scores AS (
    SELECT txn_id, entry_id, sum(t.n * e.n) / sqrt(any_value(t.squares * e.squares)) AS score
    FROM (SELECT *, sum(n * n) OVER (PARTITION BY txn_id) AS squares FROM transfer_words) AS t
    JOIN (SELECT *, sum(n * n) OVER (PARTITION BY entry_id) AS squares FROM entry_words) AS e USING (word)
    GROUP BY ALL
),
best AS (
    SELECT txn_id, min(entry_id) AS entry_id, max(score) AS score
    FROM (SELECT * FROM scores QUALIFY score >= max(score) OVER (PARTITION BY txn_id) - 1e-12)
    GROUP BY txn_id
)
SELECT txn_id, entry_id, score
FROM rule_cascade
LEFT JOIN best USING (txn_id)
WHERE rule_no IS NULL
