-- Each export row's claim number and invoice, and how many rows have that number.
-- uses: present_export parse_claim_amounts
SELECT
    row_id, claim_no, provider_name, amounts.invoice_amount,
    count(*) OVER (PARTITION BY claim_no) AS rows_with_number
FROM present_export JOIN parse_claim_amounts AS amounts USING (row_id)
