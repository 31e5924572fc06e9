-- The lag in days of every export row that has both dates.
-- uses: parse_claim_dates
SELECT greatest(floor(date_diff('second', service_date, claim_date) / 86400), 0) AS x
FROM parse_claim_dates
WHERE service_date IS NOT NULL AND claim_date IS NOT NULL
