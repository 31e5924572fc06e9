-- uses: feature_values
WITH ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM feature_values
    GROUP BY feature
), binned AS (
    SELECT *, least(floor((x - lo) * 50 / (hi - lo)) + 1, 50)::INT AS bin_no
    FROM feature_values JOIN ranges USING (feature)
)
SELECT
    feature, proxy_fraud_label, bin_no,
    lo + (bin_no - 1) * (hi - lo) / 50 AS lower_edge,
    lo + bin_no * (hi - lo) / 50 AS upper_edge,
    count(*) AS claim_count
FROM binned
GROUP BY ALL
