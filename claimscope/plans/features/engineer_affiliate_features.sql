-- uses: measured=typed_affiliate_claims claim_features
SELECT
    claim_features.*,
    CASE WHEN amount_adjustment = 0 THEN 0 ELSE 1 END AS had_pre_audit_adjustment,
    0 AS icd_code_missing,
    CASE WHEN settled_amount < invoice_amount * 0.8 THEN 1 ELSE 0 END AS proxy_fraud_label
FROM claim_features JOIN measured ON measured.row_id = claim_features.row_id
