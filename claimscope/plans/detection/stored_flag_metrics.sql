-- uses: settled_flags
SELECT
    detector,
    count(*) FILTER (NOT positive AND NOT predicted) AS tn,
    count(*) FILTER (NOT positive AND predicted) AS fp,
    count(*) FILTER (positive AND NOT predicted) AS fn,
    count(*) FILTER (positive AND predicted) AS tp,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM (
    SELECT
        positive,
        unnest(['rules', 'model', 'either', 'both']) AS detector,
        unnest([
            is_rule_flagged, is_ml_anomaly, is_rule_flagged OR is_ml_anomaly, is_rule_flagged AND is_ml_anomaly
        ]) AS predicted
    FROM settled_flags
)
GROUP BY detector
