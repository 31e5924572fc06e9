-- The delivered records that were not quarantined, in the shape of an export.
-- uses: ingest_claim_exports
SELECT line_id AS row_id, * EXCLUDE (line_id, file_name, reject_reason)
FROM ingest_claim_exports
WHERE reject_reason IS NULL
