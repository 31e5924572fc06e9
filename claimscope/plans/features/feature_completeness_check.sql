-- uses: engineer_affiliate_features
WITH counted AS (
    SELECT
        feature,
        count(*) AS row_count,
        count(*) FILTER (x IS NULL OR isnan(x)) AS null_count,
        count(*) FILTER (isinf(x)) AS infinite_count
    FROM (SELECT COLUMNS(* EXCLUDE (row_id, proxy_fraud_label))::DOUBLE FROM engineer_affiliate_features)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
    GROUP BY feature
)
SELECT *, sum(null_count + infinite_count) OVER () = 0 AS may_save FROM counted
