-- Each flag with its finite score, and its rule names as one text if it has any.
SELECT
    claim_id,
    overall_risk_level,
    CASE WHEN isfinite(anomaly_score) THEN anomaly_score END AS score,
    list_aggregate([reason.name FOR reason IN rule_flag_reasons], 'string_agg', '; ') AS fired
FROM fraud_flags
