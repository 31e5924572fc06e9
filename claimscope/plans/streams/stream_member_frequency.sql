-- uses: newest_saves
SELECT
    claim_id,
    insuree_id,
    date_claimed,
    CASE WHEN insuree_id IS NOT NULL AND date_claimed IS NOT NULL THEN count(*) OVER (
        PARTITION BY insuree_id ORDER BY date_claimed RANGE INTERVAL 89 DAYS PRECEDING
    ) END AS claims_90d
FROM newest_saves
