-- By the rank-sum formula, with tied scores sharing their mean rank.
-- uses: settled_flags
SELECT
    count(*) FILTER (positive) AS positive_count,
    count(*) FILTER (NOT positive) AS negative_count,
    (sum(mean_rank) FILTER (positive) - positive_count * (positive_count + 1) / 2)
        / nullif(positive_count * negative_count, 0) AS roc_auc
FROM (
    SELECT
        positive,
        rank() OVER (ORDER BY anomaly_score DESC) + (count(*) OVER (PARTITION BY anomaly_score) - 1) / 2
            AS mean_rank
    FROM settled_flags
    WHERE isfinite(anomaly_score)
)
