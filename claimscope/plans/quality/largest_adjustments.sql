-- uses: home_currency_claims
SELECT
    row_number() OVER (ORDER BY amount_adjustment DESC, row_id)::INT AS rank_no,
    row_id, hash_claim_no, service, invoice_amount, inv_amount, settled_amount, amount_adjustment,
    status, notes
FROM home_currency_claims
WHERE amount_adjustment IS NOT NULL
QUALIFY rank_no <= 10
