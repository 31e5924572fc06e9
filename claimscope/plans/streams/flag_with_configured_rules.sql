-- uses: upsert_rule_flags apply_configured_rules
WITH hits AS (
    SELECT save_id, list(rule_id ORDER BY rule_id) AS ids, list(rule_name ORDER BY rule_id) AS names
    FROM apply_configured_rules GROUP BY save_id
)
SELECT
    claim_id,
    save_id,
    if(save_id IS NULL, is_rule_flagged, ids IS NOT NULL) AS is_rule_flagged,
    if(save_id IS NULL, NULL, coalesce(ids, [])) AS rule_ids,
    if(save_id IS NULL, rule_names, coalesce(names, [])) AS rule_names,
    anomaly_score,
    is_ml_anomaly,
    CASE WHEN save_id IS NULL THEN overall_risk_level
         WHEN ids IS NOT NULL AND is_ml_anomaly THEN 'HIGH'
         WHEN ids IS NOT NULL OR is_ml_anomaly OR anomaly_score < -0.1 THEN 'MEDIUM'
         ELSE 'LOW'
    END AS overall_risk_level,
    created_at,
    updated_at
FROM upsert_rule_flags LEFT JOIN hits USING (save_id)
