-- uses: checked=paid_claim_events fired_rules
WITH names AS (
    SELECT unnest([
        'Claim lag exceeds 90 days', 'Invoice inflation above 3x', 'Vague ICD code used',
        'Claim filed after audit date', 'High-value claim with vague diagnosis', 'Any rule'
    ]) AS rule_name
), hits AS (
    SELECT unnest(list_append(rule_names, 'Any rule')) AS rule_name, is_suspicious, len(rule_names) AS fired
    FROM fired_rules
    WHERE len(rule_names) > 0
)
SELECT
    rule_name,
    count(fired) AS fired_count,
    count(*) FILTER (is_suspicious = 1) AS suspicious_count,
    count(*) FILTER (fired = 1) AS sole_count,
    coalesce(suspicious_count / nullif(fired_count, 0), 0) AS precision_score,
    coalesce(suspicious_count / (SELECT nullif(sum(is_suspicious), 0) FROM checked), 0) AS recall_score
FROM names LEFT JOIN hits USING (rule_name)
GROUP BY rule_name
