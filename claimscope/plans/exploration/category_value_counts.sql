-- uses: present_export
SELECT column_name, coalesce(value, '') AS category, count(*) AS row_count
FROM present_export
UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, claim_type, prod_currency, inv_currency, diagnosis_code))
GROUP BY ALL
