-- uses: date_readings
SELECT column_name, raw_value, count(*) AS row_count, min(row_id) AS first_row_id
FROM date_readings
WHERE raw_value IS NOT NULL AND parsed IS NULL
GROUP BY ALL
