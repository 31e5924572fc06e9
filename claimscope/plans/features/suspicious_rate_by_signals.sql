-- uses: clean_claims
SELECT
    had_pre_audit_adjustment, service_date_invalid, icd_code_missing,
    count(*) AS claim_count,
    count(*) FILTER (is_suspicious = 1) AS suspicious_count,
    avg(is_suspicious) AS suspicious_rate
FROM clean_claims
GROUP BY ALL
