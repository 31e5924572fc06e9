-- uses: engineer_features
SELECT
    benefit_code,
    count(*) AS claim_count,
    count(invoice_amount) AS invoice_count,
    median(invoice_amount) AS median_invoice,
    count(*) FILTER (amount_vs_benchmark > 3) AS over_3x_count
FROM clean_claims JOIN engineer_features USING (row_id)
GROUP BY benefit_code
