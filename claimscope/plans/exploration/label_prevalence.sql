-- uses: clean_claims
WITH counted AS (
    SELECT 'raw' AS stage, count(*) FILTER (settled_amount < invoice_amount * 0.8) AS hits, count(*) AS n
    FROM parse_claim_amounts
    UNION ALL
    SELECT 'cleaned', count(*) FILTER (is_suspicious = 1), count(*) FROM clean_claims
)
SELECT
    stage,
    hits AS suspicious_count,
    n - hits AS normal_count,
    hits / nullif(n, 0) AS suspicious_rate,
    CASE WHEN n > 0 THEN least(greatest(round_even(1000 * hits / n, 0), 10), 500) / 1000 END AS contamination
FROM counted
