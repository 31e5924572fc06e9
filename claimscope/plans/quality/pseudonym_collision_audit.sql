-- uses: present_export
WITH identifiers AS (
    SELECT DISTINCT column_name, value
    FROM present_export
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (membership_no, invoice_number, claim_no, policy_code))
), pseudonyms AS (
    SELECT
        column_name, hash_length, sha256(value)[:hash_length] AS pseudonym,
        count(value) OVER (PARTITION BY column_name, hash_length, pseudonym) AS sharers
    FROM (SELECT *, unnest([6, 8, 12]) AS hash_length FROM identifiers)
)
SELECT
    column_name,
    hash_length,
    count(pseudonym) AS distinct_values,
    count(DISTINCT pseudonym) AS distinct_pseudonyms,
    count(*) FILTER (sharers > 1) AS colliding_values
FROM pseudonyms
GROUP BY ALL
