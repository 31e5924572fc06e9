-- The flags of claims whose newest save has both amounts, and whether it was settled short.
-- uses: newest_saves
SELECT fraud_flags.*, approved::DOUBLE < claimed::DOUBLE * 0.8 AS positive
FROM fraud_flags JOIN newest_saves USING (claim_id)
WHERE positive IS NOT NULL
