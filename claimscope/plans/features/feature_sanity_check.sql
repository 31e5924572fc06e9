-- uses: feature_values
WITH placed AS (
    SELECT
        feature,
        CASE feature
            WHEN 'claim_lag_days' THEN 1 + (x > 7)::INT + (x > 30)::INT + (x > 90)::INT + (x > 180)::INT
            WHEN 'invoice_inflation_ratio' THEN 1 + (x > 1)::INT + (x > 1.5)::INT + (x > 3)::INT
            ELSE 1 + (x > 0)::INT
        END AS bucket_no,
        CASE feature
            WHEN 'claim_lag_days' THEN ['0-7d', '8-30d', '31-90d', '91-180d', '>180d'][bucket_no]
            WHEN 'invoice_inflation_ratio' THEN ['=1', '1-1.5x', '1.5-3x', '>3x'][bucket_no]
            ELSE ['0', '1'][bucket_no]
        END AS bucket,
        proxy_fraud_label
    FROM feature_values
    WHERE x >= 0 AND feature IN (
        'claim_lag_days', 'invoice_inflation_ratio', 'icd_is_vague', 'had_pre_audit_adjustment',
        'icd_code_missing'
    )
    UNION ALL
    SELECT 'overall', 1, 'all', proxy_fraud_label FROM engineer_features
)
SELECT
    feature, bucket, bucket_no,
    count(*) AS claim_count,
    count(*) FILTER (proxy_fraud_label = 1) AS suspicious_count,
    avg(proxy_fraud_label) AS suspicious_rate
FROM placed
GROUP BY ALL
