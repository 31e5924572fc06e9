SELECT
    save_id, claim_id, saved_at,
    coalesce(claimed::DOUBLE, 0) AS claimed_amount,
    coalesce(approved::DOUBLE, 0) AS approved_amount,
    date_from, date_claimed, audit_date,
    main_code.icd_code,
    second_code.icd_code AS icd_code_1,
    facility_name AS provider_name,
    CASE WHEN membership_no NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN sha256(membership_no)[:12] END AS hash_membership_no,
    benefit_code
FROM (SELECT DISTINCT * FROM claim_saves) AS saves
LEFT JOIN facilities USING (facility_id)
LEFT JOIN insurees USING (insuree_id)
LEFT JOIN icd_codes AS main_code ON main_code.icd_id = saves.icd_id
LEFT JOIN icd_codes AS second_code ON second_code.icd_id = saves.icd_1_id
