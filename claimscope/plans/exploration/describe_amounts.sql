-- uses: parse_claim_amounts
SELECT
    column_name,
    count(x) AS value_count, favg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS maximum
FROM parse_claim_amounts UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('_amount$')))
GROUP BY column_name
