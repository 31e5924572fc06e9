-- uses: worded_flags
SELECT
    claim_id,
    overall_risk_level AS risk_level,
    coalesce(
        fired,
        'Anomaly score: ' || if(score < 0, '-', '') || round(abs(score)::VARCHAR::DECIMAL(38, 20), 3)
    ) AS explanation
FROM (SELECT DISTINCT claim_id FROM claim_saves) LEFT JOIN worded_flags USING (claim_id)
