-- uses: clean_claims
SELECT hash_membership_no, count(*) AS member_claim_count, count(*) > 20 AS is_frequent
FROM clean_claims
GROUP BY hash_membership_no
