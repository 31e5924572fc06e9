-- uses: upsert_rule_flags
SELECT * FROM upsert_rule_flags
