-- uses: explore_claims
SELECT
    count(*) FILTER (icd_is_vague = 1) AS vague_count,
    avg(icd_is_vague) AS vague_rate,
    median(member_claim_count) AS median_member_claims,
    max(member_claim_count) AS max_member_claims,
    count(*) FILTER (member_claim_count > 20) AS frequent_member_rows,
    median(amount_vs_benchmark) AS median_benchmark_ratio,
    count(*) FILTER (amount_vs_benchmark > 3) AS over_3x_benchmark_rows
FROM explore_claims
