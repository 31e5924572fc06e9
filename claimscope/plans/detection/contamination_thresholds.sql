WITH scored AS (
    SELECT
        count(*) AS n,
        coalesce(list(anomaly_score ORDER BY anomaly_score), []) AS scores,
        coalesce(list(anomaly_score) FILTER (is_rule_flagged), []) AS rule_flagged_scores,
        unnest([10, 50, 80, 104, 500]) AS per_mille
    FROM fraud_flags
    WHERE isfinite(anomaly_score)
), cut AS (
    SELECT
        *,
        scores[(n - 1) * per_mille // 1000 + 1] AS below,
        scores[((n - 1) * per_mille + 999) // 1000 + 1] AS above,
        below + (above - below) * ((n - 1) * per_mille % 1000) / 1000 AS threshold
    FROM scored
)
SELECT
    per_mille,
    n AS scored_count,
    threshold,
    len([score FOR score IN scores IF score < threshold]) AS flagged_count,
    len([score FOR score IN rule_flagged_scores IF score < threshold]) AS also_rule_flagged_count
FROM cut
