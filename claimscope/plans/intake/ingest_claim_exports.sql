WITH records AS (
    SELECT
        line_id,
        file_name,
        line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM export_lines
), split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(text, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] END AS fields
    FROM records
), layouts AS (
    SELECT
        file_name,
        [replace(lower(regexp_replace(name, '^ +| +$', '', 'g')), ' ', '_') FOR name IN fields] AS names,
        [
            'policy_code', 'plan_name', 'membership_no', 'patient_name', 'principal_member', 'payee',
            'claim_date', 'claim_type', 'payment_from', 'provider_name', 'service', 'doctor',
            'diagnosis_code', 'diagnosis', 'invoice_number', 'claim_no', 'prod_currency',
            'invoice_amount', 'settled_amount', 'inv_currency', 'inv_amount', 'payable_amount', 'notes',
            'group_name', 'benefit_code', 'claim_sub_type', 'icd_code', 'claim_audit_date',
            'service_date', 'status'
        ] AS wanted
    FROM split
    WHERE is_header
), judged AS (
    SELECT
        line_id,
        file_name,
        CASE WHEN list_sort(names) IS DISTINCT FROM list_sort(wanted) THEN 'bad_header'
             WHEN fields IS NULL OR len(fields) > 30 THEN 'bad_record'
        END AS reject_reason,
        [fields[list_position(names, name)] FOR name IN wanted] AS texts
    FROM split JOIN layouts USING (file_name)
    WHERE NOT is_header
), accepted AS (
    SELECT
        * EXCLUDE (texts),
        [
            CASE WHEN reject_reason IS NULL AND text NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ) THEN text END
            FOR text IN texts
        ] AS v
    FROM judged
)
SELECT
    line_id, file_name, reject_reason,
    v[1] AS policy_code, v[2] AS plan_name, v[3] AS membership_no, v[4] AS patient_name,
    v[5] AS principal_member, v[6] AS payee, v[7] AS claim_date, v[8] AS claim_type,
    v[9] AS payment_from, v[10] AS provider_name, v[11] AS service, v[12] AS doctor,
    v[13] AS diagnosis_code, v[14] AS diagnosis, v[15] AS invoice_number, v[16] AS claim_no,
    v[17] AS prod_currency, v[18] AS invoice_amount, v[19] AS settled_amount, v[20] AS inv_currency,
    v[21] AS inv_amount, v[22] AS payable_amount, v[23] AS notes, v[24] AS group_name,
    v[25] AS benefit_code, v[26] AS claim_sub_type, v[27] AS icd_code, v[28] AS claim_audit_date,
    v[29] AS service_date, v[30] AS status
FROM accepted
