-- uses: engineer_features
SELECT
    provider_name,
    date_trunc('month', claim_date)::DATE AS claim_month,
    count(*) AS claim_count,
    count(*) FILTER (is_suspicious = 1) AS suspicious_count,
    round(coalesce(fsum(invoice_amount), 0), 2) AS total_invoiced,
    round(coalesce(fsum(settled_amount), 0), 2) AS total_settled,
    favg(invoice_inflation_ratio) AS avg_inflation
FROM clean_claims JOIN engineer_features USING (row_id)
WHERE provider_name IS NOT NULL AND claim_date IS NOT NULL
GROUP BY ALL
