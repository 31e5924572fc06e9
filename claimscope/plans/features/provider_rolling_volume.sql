-- uses: clean_claims
SELECT
    *,
    CASE WHEN claim_day IS NOT NULL AND provider_name IS NOT NULL THEN count(*) OVER (
        PARTITION BY provider_name ORDER BY claim_day RANGE INTERVAL 29 DAYS PRECEDING
    ) END AS claims_30d
FROM (SELECT row_id, provider_name, claim_date::DATE AS claim_day FROM clean_claims)
