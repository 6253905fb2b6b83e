-- uses: nearest_typology
SELECT
    payment_format,
    ts::DATE AS pay_date,
    count(*) AS undecided,
    count(*) FILTER (score IS NULL OR score < 0.45 - 1e-12) AS weak,
    avg(score) AS mean_similarity,
    100 * weak / undecided AS weak_pct
FROM nearest_typology
JOIN transfers USING (txn_id)
GROUP BY payment_format, pay_date
HAVING weak > 0
