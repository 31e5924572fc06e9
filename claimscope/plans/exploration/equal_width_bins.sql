-- The histogram, empty bins included, of a table called `binned` with the columns `x` and `bins`.
WITH ranged AS (
    SELECT
        *,
        if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS margin,
        min(x) OVER () - margin AS lo,
        max(x) OVER () + margin AS hi
    FROM binned
), edges AS (
    SELECT *, unnest(generate_series(1, bins))::INT AS bin_no FROM (SELECT DISTINCT lo, hi, bins FROM ranged)
), counts AS (
    SELECT least(floor((x - lo) * bins / (hi - lo)) + 1, bins)::INT AS bin_no, count(*) AS claim_count
    FROM ranged
    GROUP BY ALL
)
SELECT
    bin_no,
    lo + (bin_no - 1) * (hi - lo) / bins AS lower_edge,
    lo + bin_no * (hi - lo) / bins AS upper_edge,
    coalesce(claim_count, 0) AS claim_count
FROM edges LEFT JOIN counts USING (bin_no)
