-- The first of each set of rows that are equal once typed and repaired.
-- uses: typed_export
SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
FROM (
    SELECT
        * REPLACE (coalesce(service_date, claim_date) AS service_date),
        (typed_export.service_date IS NULL)::INT AS service_date_invalid
    FROM typed_export
)
GROUP BY ALL
