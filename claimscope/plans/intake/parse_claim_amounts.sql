WITH numbers AS (
    SELECT
        row_id,
        try_cast(regexp_extract(
            replace(replace(COLUMNS('_amount$'), ',', ''), 'KES', ''),
            '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$',
            1
        ) AS DOUBLE)
    FROM raw_claims
)
SELECT row_id, CASE WHEN isfinite(COLUMNS('_amount$')) THEN COLUMNS('_amount$') END
FROM numbers
