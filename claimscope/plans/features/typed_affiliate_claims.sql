-- The other scheme's claims with real dates, finite amounts and the keys to count by.
SELECT
    row_id, provider_name, benefit_code, icd_code, amount_adjustment,
    hash_membership_no AS member_key,
    hash_claim_no AS claim_key,
    CASE WHEN isfinite(COLUMNS('_amount$')) THEN COLUMNS('_amount$') END,
    CASE WHEN regexp_full_match(COLUMNS('_date$'), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
              AND NOT starts_with(COLUMNS('_date$'), '0000')
         THEN try_strptime(COLUMNS('_date$'), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
    END
FROM affiliate_claims
