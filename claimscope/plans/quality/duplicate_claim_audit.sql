-- uses: billed_lines
SELECT
    coalesce(sum(lines), 0)::BIGINT AS rows_sharing_number,
    count(claim_no) AS repeated_numbers,
    count(claim_no) FILTER (amounts > 1) AS numbers_with_differing_amounts
FROM (
    SELECT claim_no, count(*) AS lines, count(DISTINCT invoice_amount) AS amounts
    FROM billed_lines
    WHERE rows_with_number > 1
    GROUP BY claim_no
)
