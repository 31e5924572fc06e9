-- The logarithms of the positive invoices, to be counted in 60 bins.
-- uses: parse_claim_amounts
SELECT log10(invoice_amount) AS x, 60 AS bins FROM parse_claim_amounts WHERE invoice_amount > 0
