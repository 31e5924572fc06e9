-- uses: deduplicated_claims
SELECT
    row_id,
    coalesce(plan_name, 'UNKNOWN') AS plan_name,
    coalesce(payee, 'UNKNOWN') AS payee,
    claim_type, payment_from, provider_name, service,
    coalesce(diagnosis_code, 'OTHERS') AS diagnosis_code,
    coalesce(diagnosis, 'UNKNOWN') AS diagnosis,
    prod_currency, inv_currency,
    coalesce(notes, '') AS notes,
    coalesce(group_name, 'INDIVIDUAL') AS group_name,
    benefit_code, claim_sub_type,
    coalesce(icd_code, 'UNKNOWN') AS icd_code,
    status, hash_membership_no, hash_invoice_no, hash_claim_no, hash_policy_code,
    claim_date, claim_audit_date, service_date,
    invoice_amount, settled_amount, inv_amount, payable_amount,
    invoice_amount - inv_amount AS amount_adjustment,
    service_date_invalid,
    CASE WHEN invoice_amount = inv_amount THEN 0 ELSE 1 END AS had_pre_audit_adjustment,
    CASE WHEN settled_amount < invoice_amount * 0.8 THEN 1 ELSE 0 END AS is_suspicious,
    (claims.icd_code IS NULL)::INT AS icd_code_missing
FROM deduplicated_claims AS claims
WHERE prod_currency = 'KES' AND inv_currency = 'KES' AND benefit_code IS NOT NULL
