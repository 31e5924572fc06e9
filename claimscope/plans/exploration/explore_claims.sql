-- uses: measured=keyed_export claim_features
SELECT
    row_id, member_key AS member_hash, claim_key AS claim_no, provider_name, benefit_code, icd_code,
    claim_date, service_date, invoice_amount, settled_amount,
    invoice_inflation_ratio, claim_lag_days, icd_is_vague, provider_avg_inflation,
    if(provider_name IS NULL, 1, provider_claim_count) AS provider_claim_count,
    member_claim_count, amount_vs_benchmark,
    CASE WHEN settled_amount < invoice_amount * 0.8 THEN 1 ELSE 0 END AS proxy_fraud_label
FROM measured JOIN claim_features USING (row_id)
