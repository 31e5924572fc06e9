SELECT * FROM fraud_flags SEMI JOIN reviewer_decisions USING (claim_id)
