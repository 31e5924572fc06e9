-- The anonymised export with its dates and amounts parsed.
-- uses: anonymise_claims parse_claim_dates parse_claim_amounts
SELECT
    texts.* EXCLUDE (
        claim_date, service_date, claim_audit_date,
        invoice_amount, settled_amount, inv_amount, payable_amount
    ),
    dates.* EXCLUDE (row_id, audit_from_serial),
    amounts.* EXCLUDE (row_id)
FROM anonymise_claims AS texts
JOIN parse_claim_dates AS dates ON dates.row_id = texts.row_id
JOIN parse_claim_amounts AS amounts ON amounts.row_id = texts.row_id
