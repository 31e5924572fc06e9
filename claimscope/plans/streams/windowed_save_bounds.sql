-- Per facility and seven-day period: all its saves, and those that came less than two days late.
SELECT facility_id, first_day, count(*) FILTER (NOT is_late) AS punctual_saves, count(*) AS all_saves
FROM (
    SELECT
        facility_id,
        max(saved_at) OVER (ORDER BY received_at) >= saved_at + INTERVAL 48 HOURS AS is_late,
        (saved_at AT TIME ZONE 'UTC')::DATE - unnest(range(7))::INT AS first_day
    FROM (SELECT DISTINCT * FROM claim_saves)
)
WHERE facility_id IS NOT NULL
GROUP BY ALL
