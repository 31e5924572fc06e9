-- The cleaned claims, with the keys that their features are counted by.
-- uses: clean_claims
SELECT *, hash_membership_no AS member_key, hash_claim_no AS claim_key FROM clean_claims
