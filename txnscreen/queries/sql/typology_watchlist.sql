-- uses: fan_out_days, structuring_bursts, fan_in_peaks, slow_aggregation, scatter_gather
-- uses: stack_chains, money_cycles, rapid_cycles, rule_cascade
WITH first_transfers (txn_id, typology) AS (
    SELECT first_txn_id, 'Stack' FROM stack_chains
    UNION ALL SELECT first_txn_id, 'Cycle' FROM money_cycles
    UNION ALL SELECT first_txn_id, 'Rapid Cycle' FROM rapid_cycles
),
named (bank, account, typology) AS (
    SELECT from_bank, from_account, 'Fan-Out' FROM fan_out_days
    UNION ALL SELECT from_bank, from_account, 'Fan-Out Micro' FROM structuring_bursts
    UNION ALL SELECT to_bank, to_account, 'Fan-In' FROM fan_in_peaks
    UNION ALL SELECT to_bank, to_account, 'Fan-In Aggregation' FROM slow_aggregation
    UNION ALL SELECT origin_bank, origin_account, 'Scatter-Gather' FROM scatter_gather
    UNION ALL SELECT collector_bank, collector_account, 'Scatter-Gather' FROM scatter_gather
    UNION ALL SELECT from_bank, from_account, typology FROM first_transfers JOIN transfers USING (txn_id)
),
severities AS (
    SELECT typology, min(list_position(['Critical', 'High', 'Medium', 'Low'], risk_level)) AS severity
    FROM typologies
    GROUP BY typology
),
alerts AS (
    SELECT transfers.* FROM transfers JOIN rule_cascade USING (txn_id) WHERE rule_no IN (2, 3, 4)
),
flagged (bank, account, has_alert) AS (
    SELECT from_bank, from_account, true FROM alerts
    UNION SELECT to_bank, to_account, true FROM alerts
)
SELECT
    bank,
    account,
    count(*) AS finding_count,
    list_sort(list(DISTINCT typology)) AS typology_names,
    ['Critical', 'High', 'Medium', 'Low'][min(severity)] AS risk_level,
    count(has_alert) > 0 AS rule_flagged
FROM named
LEFT JOIN severities USING (typology)
LEFT JOIN flagged USING (bank, account)
GROUP BY bank, account
