-- uses: clean_claims
SELECT * FROM clean_claims
