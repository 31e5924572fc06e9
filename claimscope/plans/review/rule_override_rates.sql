WITH fired AS (
    SELECT DISTINCT claim_id, unnest([reason.name FOR reason IN rule_flag_reasons]) AS rule_name FROM fraud_flags
), standing AS (
    SELECT claim_id, reviewer_decision
    FROM reviewer_overrides
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC, override_id DESC) = 1
)
SELECT
    rule_name,
    count(*) AS flagged_count,
    count(reviewer_decision) AS reviewed_count,
    count(*) FILTER (reviewer_decision = 'APPROVE') AS approved_count,
    count(*) FILTER (reviewer_decision = 'REJECT') AS rejected_count,
    count(*) FILTER (reviewer_decision = 'ESCALATE') AS escalated_count,
    approved_count / nullif(reviewed_count, 0) AS approval_rate
FROM fired LEFT JOIN standing USING (claim_id)
WHERE rule_name IS NOT NULL
GROUP BY rule_name
