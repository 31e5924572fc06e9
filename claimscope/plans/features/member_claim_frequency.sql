-- uses: clean_claims
SELECT
    *,
    CASE WHEN claim_day IS NOT NULL THEN count(*) OVER (
        PARTITION BY hash_membership_no ORDER BY claim_day RANGE INTERVAL 89 DAYS PRECEDING
    ) END AS claims_90d
FROM (SELECT row_id, hash_membership_no, claim_date::DATE AS claim_day FROM clean_claims)
