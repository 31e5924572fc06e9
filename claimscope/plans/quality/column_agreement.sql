-- uses: deduplicated_claims
WITH compared AS (
    SELECT
        prod_currency = 'KES' AND inv_currency = 'KES' AS in_shillings,
        unnest(['currency', 'invoice']) AS column_pair,
        unnest([prod_currency = inv_currency, invoice_amount = inv_amount]) IS NOT TRUE AS differs
    FROM deduplicated_claims
), counted AS (
    SELECT 'deduplicated' AS stage, column_pair, count(*) AS row_count,
           count(*) FILTER (differs) AS mismatch_count
    FROM compared GROUP BY column_pair
    UNION ALL
    SELECT 'kes_only', column_pair, count(*) FILTER (in_shillings), count(*) FILTER (in_shillings AND differs)
    FROM compared GROUP BY column_pair
)
SELECT *, mismatch_count / nullif(row_count, 0) AS mismatch_share, mismatch_count = 0 AS all_match
FROM counted
