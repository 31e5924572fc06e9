-- uses: home_currency_claims
SELECT
    count(*) AS mismatch_count,
    count(*) FILTER (x > 0) AS upward_count,
    count(*) FILTER (x < 0) AS downward_count,
    count(x) AS value_count, favg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS maximum
FROM (SELECT amount_adjustment AS x FROM home_currency_claims)
WHERE x IS DISTINCT FROM 0
