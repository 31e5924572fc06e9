-- uses: present_export
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code)::INT AS rank_no,
    code,
    count(*) AS row_count,
    column_name = 'icd_code' AND code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') AS is_vague
FROM present_export UNPIVOT (code FOR column_name IN (benefit_code, icd_code))
GROUP BY column_name, code
QUALIFY rank_no <= if(column_name = 'icd_code', 20, 10)
