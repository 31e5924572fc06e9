-- Each finite feature value of the cleaned claims, with the claim's label.
-- uses: engineer_features
SELECT feature, x, proxy_fraud_label
FROM (SELECT proxy_fraud_label, COLUMNS(* EXCLUDE (row_id, proxy_fraud_label))::DOUBLE FROM engineer_features)
UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE proxy_fraud_label)))
WHERE isfinite(x)
