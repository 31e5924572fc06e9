-- uses: measured=keyed_clean_claims claim_features
SELECT claim_features.*, had_pre_audit_adjustment, icd_code_missing, is_suspicious AS proxy_fraud_label
FROM claim_features JOIN measured ON measured.row_id = claim_features.row_id
