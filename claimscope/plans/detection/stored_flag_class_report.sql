-- uses: settled_flags
WITH classes AS (
    SELECT
        if(class, 'Suspicious', 'Normal') AS report_line,
        coalesce(avg((positive = class)::INT) FILTER (is_ml_anomaly = class), 0) AS p,
        coalesce(avg((is_ml_anomaly = class)::INT) FILTER (positive = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        count(*) FILTER (positive = class) AS n
    FROM (SELECT *, unnest([true, false]) AS class FROM settled_flags)
    GROUP BY class
)
SELECT report_line, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM classes
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT FROM classes
UNION ALL
SELECT 'accuracy', avg(correct), avg(correct), avg(correct), count(*)
FROM (SELECT (positive = is_ml_anomaly)::INT AS correct FROM settled_flags)
