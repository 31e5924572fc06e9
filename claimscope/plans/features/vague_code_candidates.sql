-- uses: clean_claims
SELECT
    icd_code,
    count(row_id) AS claim_count,
    avg(is_suspicious) AS suspicious_rate,
    icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') AS already_vague
FROM (
    SELECT DISTINCT icd_code
    FROM icd_codes
    WHERE regexp_matches(
        translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'unspecified|not elsewhere classified'
    )
) LEFT JOIN clean_claims USING (icd_code)
GROUP BY icd_code
