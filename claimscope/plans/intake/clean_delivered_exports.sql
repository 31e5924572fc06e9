-- uses: raw_claims=accepted_records clean_claims
SELECT * FROM clean_claims
