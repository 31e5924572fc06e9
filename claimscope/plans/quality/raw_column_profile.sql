-- uses: present_export
WITH cells AS (
    SELECT
        column_name,
        value,
        try_cast(regexp_extract(
            replace(replace(value, ',', ''), 'KES', ''),
            '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$',
            1
        ) AS DOUBLE) AS number
    FROM present_export UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
)
SELECT
    column_name,
    count(*) AS row_count,
    count(value) AS present_count,
    count(*) - count(value) AS missing_count,
    count(*) FILTER (isfinite(number)) AS numeric_count,
    row_number() OVER (ORDER BY count(value), column_name)::INT AS missing_rank
FROM cells
GROUP BY column_name
