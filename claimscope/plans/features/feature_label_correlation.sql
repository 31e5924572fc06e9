-- uses: feature_values
SELECT
    feature,
    count(*) AS value_count,
    CASE WHEN min(x) < max(x) AND min(proxy_fraud_label) < max(proxy_fraud_label)
         THEN corr(x, proxy_fraud_label)
    END AS correlation
FROM feature_values
GROUP BY feature
