-- uses: home_currency_claims clean_claims
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS dropped_rows
FROM (
    SELECT 1 AS stage_no, 'loaded' AS stage, count(*) AS row_count FROM raw_claims
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM deduplicated_claims
    UNION ALL SELECT 3, 'kes_only', count(*) FROM home_currency_claims
    UNION ALL SELECT 4, 'saved', count(*) FROM clean_claims
)
