-- uses: explore_claims
SELECT
    count(*) AS claim_count,
    min(claim_date)::DATE AS first_claim_day,
    max(claim_date)::DATE AS last_claim_day,
    count(DISTINCT provider_name) AS provider_count,
    count(DISTINCT member_hash) AS member_count,
    coalesce(fsum(invoice_amount), 0) AS total_invoiced,
    coalesce(fsum(settled_amount), 0) AS total_settled,
    total_invoiced - total_settled AS total_variance,
    total_variance / nullif(total_invoiced, 0) AS variance_share,
    avg(proxy_fraud_label) AS suspicious_rate,
    count(*) FILTER (claim_lag_days > 90) AS late_count,
    count(*) FILTER (invoice_inflation_ratio > 3) AS inflated_count,
    count(*) FILTER (icd_is_vague = 1) AS vague_count
FROM explore_claims
