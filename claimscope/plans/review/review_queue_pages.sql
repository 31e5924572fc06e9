WITH requested AS (
    SELECT 'all_high' AS request_name, * FROM fraud_flags WHERE overall_risk_level = 'HIGH'
    UNION ALL SELECT 'medium_page', * FROM fraud_flags WHERE overall_risk_level = 'MEDIUM'
    UNION ALL SELECT 'any_page', * FROM fraud_flags
)
SELECT
    request_name,
    row_number() OVER (PARTITION BY request_name ORDER BY created_at DESC, claim_id) AS queue_position,
    claim_id, overall_risk_level, anomaly_score, created_at
FROM requested
QUALIFY CASE request_name
    WHEN 'medium_page' THEN queue_position BETWEEN 21 AND 70
    WHEN 'any_page' THEN queue_position BETWEEN 101 AND 125
    ELSE true
END
