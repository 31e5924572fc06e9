-- The cleaned claims under the field names of claim events.
-- uses: clean_claims
SELECT
    row_id,
    is_suspicious,
    icd_code,
    coalesce(invoice_amount, 0) AS claimed_amount,
    coalesce(settled_amount, 0) AS approved_amount,
    service_date::DATE AS date_from,
    claim_date::DATE AS date_claimed,
    claim_audit_date::DATE AS audit_date
FROM clean_claims
