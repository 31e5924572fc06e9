-- The de-duplicated claims with both currencies in shillings, with or without a benefit.
-- uses: deduplicated_claims
SELECT *, invoice_amount - inv_amount AS amount_adjustment
FROM deduplicated_claims
WHERE prod_currency = 'KES' AND inv_currency = 'KES'
