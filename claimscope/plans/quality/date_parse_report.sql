-- uses: date_readings
SELECT
    column_name,
    count(parsed) FILTER (NOT from_serial) AS day_first_rows,
    count(*) FILTER (from_serial) AS serial_rows,
    count(*) - count(raw_value) AS missing_rows,
    count(raw_value) - count(parsed) AS unreadable_rows,
    min(parsed)::DATE AS earliest,
    max(parsed)::DATE AS latest
FROM date_readings
GROUP BY column_name
