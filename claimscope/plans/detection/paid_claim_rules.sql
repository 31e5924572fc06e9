-- The built-in rules that fire on each cleaned claim.
-- uses: checked=paid_claim_events fired_rules
SELECT row_id, rule_names FROM fired_rules
