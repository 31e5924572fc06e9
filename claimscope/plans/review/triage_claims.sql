-- uses: upsert_rule_flags record_overrides
WITH decisions AS (
    SELECT claim_id, reviewer_decision, created_at, false AS is_request, override_id AS id
    FROM reviewer_overrides
    UNION ALL
    SELECT claim_id, reviewer_decision, created_at, true, request_id
    FROM record_overrides WHERE outcome = 'recorded'
), latest AS (
    SELECT claim_id, reviewer_decision, created_at AS decided_at FROM decisions
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY created_at DESC, is_request DESC, id DESC
    ) = 1
), judged AS (
    SELECT
        claim_id, overall_risk_level, reviewer_decision, decided_at, created_at,
        CASE WHEN reviewer_decision = 'APPROVE' THEN 'approved'
             WHEN reviewer_decision = 'REJECT' THEN 'rejected'
             WHEN reviewer_decision = 'ESCALATE' THEN 'escalated'
             WHEN overall_risk_level = 'LOW' THEN 'auto_cleared'
             ELSE 'awaiting_review'
        END AS status
    FROM upsert_rule_flags LEFT JOIN latest USING (claim_id)
)
SELECT
    * EXCLUDE (created_at),
    CASE WHEN status = 'awaiting_review' THEN row_number() OVER (
        PARTITION BY status ORDER BY overall_risk_level = 'HIGH' DESC, created_at DESC, claim_id
    ) END AS queue_position
FROM judged
