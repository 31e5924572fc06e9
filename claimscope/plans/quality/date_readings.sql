-- Each date cell of the export beside what it was read as.
-- uses: present_export parse_claim_dates
SELECT
    row_id,
    unnest(['claim_date', 'service_date', 'claim_audit_date']) AS column_name,
    unnest([texts.claim_date, texts.service_date, texts.claim_audit_date]) AS raw_value,
    unnest([dates.claim_date, dates.service_date, dates.claim_audit_date]) AS parsed,
    unnest([false, false, audit_from_serial]) AS from_serial
FROM present_export AS texts JOIN parse_claim_dates AS dates USING (row_id)
