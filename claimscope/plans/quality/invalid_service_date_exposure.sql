-- uses: typed_export
SELECT
    coalesce(claims.status, '') AS status,
    count(*) AS claim_count,
    coalesce(fsum(settled_amount), 0) AS settled_total,
    count(*) FILTER (settled_amount > 0) = count(*) AS all_paid
FROM typed_export AS claims
WHERE service_date IS NULL
GROUP BY ROLLUP (claims.status)
HAVING claims.status IS NOT NULL OR grouping(claims.status) = 1
