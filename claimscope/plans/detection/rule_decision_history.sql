-- uses: apply_claim_rules
SELECT
    save_id, claim_id, save_no, saved_at, rule_names,
    [name FOR name IN rule_names IF NOT list_contains(earlier, name)] AS added_rules,
    [name FOR name IN earlier IF NOT list_contains(rule_names, name)] AS cleared_rules
FROM (
    SELECT *, row_number() OVER saves AS save_no, coalesce(lag(rule_names) OVER saves, []) AS earlier
    FROM fired_rules
    WINDOW saves AS (PARTITION BY claim_id ORDER BY saved_at, save_id)
)
WHERE save_no = 1 OR rule_names <> earlier
