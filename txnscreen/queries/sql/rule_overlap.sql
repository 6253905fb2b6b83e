-- uses: rule_conditions
SELECT rule_no, list_position(holds, true) AS winning_rule_no, count(*) AS transfer_count
FROM (SELECT holds, unnest([1, 2, 3, 4]) AS rule_no FROM rule_conditions)
WHERE holds[rule_no]
GROUP BY ALL
