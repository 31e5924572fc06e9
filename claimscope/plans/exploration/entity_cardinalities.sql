-- uses: anonymise_claims
SELECT
    count(DISTINCT provider_name) AS provider_count,
    count(DISTINCT hash_membership_no) AS member_count,
    count(DISTINCT icd_code) AS icd_code_count
FROM anonymise_claims
