-- uses: engineer_features
SELECT provider_name, count(*) AS provider_claim_count, favg(invoice_inflation_ratio) AS provider_avg_inflation
FROM clean_claims JOIN engineer_features USING (row_id)
WHERE provider_name IS NOT NULL
GROUP BY provider_name
