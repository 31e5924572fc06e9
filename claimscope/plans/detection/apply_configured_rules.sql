-- uses: serving_features
WITH facts AS (
    SELECT
        save_id,
        claim_id,
        unnest([
            'claimed_amount', 'approved_amount', 'claim_to_service_lag_days', 'invoice_vs_benchmark_ratio',
            'icd_code', 'icd_code_1'
        ]) AS field_name,
        unnest([claimed_amount, approved_amount, claim_lag_days, amount_vs_benchmark, NULL, NULL]) AS number,
        unnest([NULL, NULL, NULL, NULL, icd_code, icd_code_1]) AS code
    FROM map_claim_events JOIN serving_features USING (save_id, claim_id)
)
SELECT save_id, rule_id, claim_id, rule_name, description
FROM facts JOIN rule_configs USING (field_name)
WHERE CASE rule_operator
    WHEN 'greater_than' THEN NOT isnan(threshold) AND number > threshold
    WHEN 'in_list' THEN code IS NOT NULL AND list_contains(threshold_list, code)
END
