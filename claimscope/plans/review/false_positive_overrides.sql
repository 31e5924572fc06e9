SELECT override_id, claim_id, original_risk_level, anomaly_score, is_rule_flagged
FROM reviewer_overrides JOIN fraud_flags USING (claim_id)
WHERE reviewer_decision = 'APPROVE' AND original_risk_level IN ('HIGH', 'MEDIUM')
