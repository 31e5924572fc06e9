-- uses: clean_claims
SELECT DISTINCT column_name, category
FROM clean_claims
UNPIVOT INCLUDE NULLS (category FOR column_name IN (status, claim_type, prod_currency, inv_currency, diagnosis_code))
