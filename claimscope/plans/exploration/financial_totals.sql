-- uses: typed_export
SELECT
    coalesce(claims.inv_currency, '') AS inv_currency,
    count(*) AS claim_count,
    round(coalesce(fsum(invoice_amount), 0), 2) AS total_invoiced,
    round(coalesce(fsum(settled_amount), 0), 2) AS total_settled,
    round(coalesce(fsum(invoice_amount), 0) - coalesce(fsum(settled_amount), 0), 2) AS total_variance,
    total_variance / nullif(total_invoiced, 0) AS variance_share,
    count(*) FILTER (settled_amount < invoice_amount) AS underpaid_count
FROM typed_export AS claims
GROUP BY ROLLUP (claims.inv_currency)
HAVING claims.inv_currency IS NOT NULL OR grouping(claims.inv_currency) = 1
