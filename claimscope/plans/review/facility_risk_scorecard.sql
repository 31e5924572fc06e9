-- uses: upsert_rule_flags
SELECT
    facility_id,
    facility_name,
    count(*) AS claim_count,
    count(*) FILTER (overall_risk_level = 'HIGH') AS high_count,
    count(*) FILTER (overall_risk_level = 'MEDIUM') AS medium_count,
    count(*) FILTER (overall_risk_level = 'LOW') AS low_count,
    coalesce(sum(claimed) FILTER (overall_risk_level IN ('HIGH', 'MEDIUM')), 0)::DECIMAL(28, 2)
        AS claimed_in_review,
    low_count / claim_count AS auto_clear_rate
FROM newest_saves
JOIN upsert_rule_flags USING (claim_id)
LEFT JOIN facilities USING (facility_id)
WHERE facility_id IS NOT NULL
GROUP BY facility_id, facility_name
