WITH texts AS (
    SELECT row_id, field, regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM (SELECT row_id, claim_date, service_date, claim_audit_date FROM raw_claims)
    UNPIVOT INCLUDE NULLS (raw FOR field IN (claim_date, service_date, claim_audit_date))
), readings AS (
    SELECT
        row_id,
        field,
        CASE WHEN regexp_full_match(text, '\d\d?(-\d\d?-|/\d\d?/)\d{4}( \d\d?:[0-5]\d(:[0-5]\d)?)?')
                  AND NOT contains(text, '0000')
             THEN try_strptime(replace(text, '/', '-'), ['%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S'])
        END AS day_first,
        CASE WHEN field = 'claim_audit_date' AND regexp_full_match(text, '\d+(\.\d+)?')
             THEN try_cast(text AS DECIMAL(30, 20))
        END AS serial,
        CASE WHEN serial <= 2958465
             THEN TIMESTAMP '1899-12-30' + to_seconds(round(serial * 86400)::BIGINT)
        END AS from_serial
    FROM texts
)
SELECT
    row_id,
    max(day_first) FILTER (field = 'claim_date') AS claim_date,
    max(day_first) FILTER (field = 'service_date') AS service_date,
    max(coalesce(day_first, from_serial)) FILTER (field = 'claim_audit_date') AS claim_audit_date,
    count(from_serial) > 0 AS audit_from_serial
FROM readings
GROUP BY row_id
