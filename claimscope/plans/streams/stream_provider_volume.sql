SELECT
    facility_id,
    date_claimed,
    count(DISTINCT claim_id) AS day_claims,
    sum(day_claims) OVER (
        PARTITION BY facility_id ORDER BY date_claimed RANGE INTERVAL 29 DAYS PRECEDING
    )::BIGINT AS claims_30d
FROM claim_saves
WHERE facility_id IS NOT NULL AND date_claimed IS NOT NULL
GROUP BY facility_id, date_claimed
