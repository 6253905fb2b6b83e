-- uses: entry_usage
WITH entries AS (
    SELECT *, embedding::DOUBLE[] AS vector, row_number() OVER (ORDER BY learned_at NULLS FIRST, entry_id) AS age
    FROM kb_entries
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT DISTINCT ON (e.entry_id)
    e.entry_id,
    e.typology,
    o.entry_id AS older_entry_id,
    o.typology AS older_typology,
    1 - list_distance(e.vector, o.vector) ^ 2 / 2 AS similarity,
    e.typology <> o.typology AS conflicts,
    u.match_count
FROM entries AS e
JOIN entries AS o ON o.age < e.age
JOIN entry_usage AS u ON u.entry_id = e.entry_id
WHERE similarity >= 0.9
ORDER BY e.entry_id, similarity DESC, o.entry_id
