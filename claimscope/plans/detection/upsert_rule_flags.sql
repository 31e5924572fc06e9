-- uses: newest_saves apply_claim_rules
WITH applied AS (
    SELECT
        claim_id, save_id, rules.is_rule_flagged, rule_names, anomaly_score,
        coalesce(flags.is_ml_anomaly, false) AS is_ml_anomaly,
        CASE WHEN rules.is_rule_flagged AND flags.is_ml_anomaly THEN 'HIGH'
             WHEN rules.is_rule_flagged OR flags.is_ml_anomaly OR anomaly_score < -0.1 THEN 'MEDIUM'
             ELSE 'LOW'
        END AS overall_risk_level,
        coalesce(created_at, first_saved_at) AS created_at,
        saved_at AS updated_at
    FROM newest_saves
    JOIN apply_claim_rules AS rules USING (save_id, claim_id)
    LEFT JOIN fraud_flags AS flags USING (claim_id)
    WHERE flags.updated_at IS NULL OR flags.updated_at < saved_at
)
SELECT * FROM applied
UNION ALL
SELECT
    claim_id, NULL, is_rule_flagged, [reason.name FOR reason IN rule_flag_reasons], anomaly_score,
    is_ml_anomaly, overall_risk_level, created_at, updated_at
FROM fraud_flags ANTI JOIN applied USING (claim_id)
