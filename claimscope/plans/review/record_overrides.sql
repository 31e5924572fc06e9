WITH judged AS (
    SELECT
        requests.*,
        overall_risk_level,
        CASE WHEN overall_risk_level IS NULL THEN 'unknown_claim'
             WHEN reviewer_id IS NOT NULL AND reviewer_decision IN ('APPROVE', 'REJECT', 'ESCALATE')
             THEN 'recorded'
             ELSE 'invalid'
        END AS outcome
    FROM (SELECT DISTINCT * FROM reviewer_decisions) AS requests LEFT JOIN fraud_flags USING (claim_id)
)
SELECT
    request_id,
    outcome,
    CASE WHEN outcome = 'recorded'
         THEN (SELECT coalesce(max(override_id), 0) FROM reviewer_overrides)
              + row_number() OVER (PARTITION BY outcome ORDER BY request_id)
    END AS override_id,
    claim_id,
    CASE WHEN outcome = 'recorded' THEN overall_risk_level END AS original_risk_level,
    reviewer_decision,
    reviewer_id,
    coalesce(notes, '') AS notes,
    CASE WHEN outcome = 'recorded' THEN submitted_at END AS created_at
FROM judged
