-- The export with null in place of empty text and the missing markers.
SELECT
    row_id,
    CASE WHEN COLUMNS(* EXCLUDE row_id) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(* EXCLUDE row_id) END
FROM raw_claims
