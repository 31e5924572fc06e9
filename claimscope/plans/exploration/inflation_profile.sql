-- uses: parse_claim_amounts
SELECT
    count(x) AS value_count, favg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS maximum,
    count(*) FILTER (x > 3) AS over_3_count
FROM (SELECT invoice_amount / nullif(settled_amount, 0) AS x FROM parse_claim_amounts)
