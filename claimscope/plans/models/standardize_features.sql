-- uses: engineer_features
SELECT
    row_id,
    CASE WHEN min(COLUMNS(* EXCLUDE row_id)) OVER () = max(COLUMNS(* EXCLUDE row_id)) OVER () THEN 0
         ELSE (COLUMNS(* EXCLUDE row_id) - favg(COLUMNS(* EXCLUDE row_id)) OVER ())
              / stddev_pop(COLUMNS(* EXCLUDE row_id)) OVER ()
    END
FROM (SELECT * EXCLUDE (proxy_fraud_label) FROM engineer_features WHERE isfinite(COLUMNS(*)::DOUBLE))
