-- uses: billed_lines
SELECT
    row_id, coalesce(sha256(claim_no)[:12], 'unknown') AS hash_claim_no,
    provider_name, invoice_amount, rows_with_number
FROM billed_lines
WHERE rows_with_number > 1
