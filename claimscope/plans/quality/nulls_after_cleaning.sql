-- uses: clean_claims
SELECT *, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS rank_no
FROM (SELECT count(*) - count(COLUMNS(*)) FROM clean_claims)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
