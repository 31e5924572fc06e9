-- uses: checked=map_claim_events fired_rules
SELECT save_id, claim_id, rule_names, len(rule_names) > 0 AS is_rule_flagged FROM fired_rules
