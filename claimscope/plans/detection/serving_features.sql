-- uses: map_claim_events provider_profiles member_profiles benefit_benchmarks
SELECT
    save_id,
    claim_id,
    CASE WHEN approved_amount > 0 THEN least(claimed_amount / approved_amount, 10)
         WHEN approved_amount = 0 AND claimed_amount = 0 THEN 0
         ELSE 1
    END AS invoice_inflation_ratio,
    greatest(coalesce(date_claimed - date_from, 0), 0)::DOUBLE AS claim_lag_days,
    CASE WHEN icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') THEN 1 ELSE 0 END AS icd_is_vague,
    coalesce(provider_avg_inflation, 1) AS provider_avg_inflation,
    coalesce(provider_claim_count, 1) AS provider_claim_count,
    coalesce(member_claim_count, 1) AS member_claim_count,
    CASE WHEN median_invoice <> 0 THEN least(claimed_amount / median_invoice, 10)
         WHEN median_invoice = 0 AND claimed_amount > 0 THEN 10
         ELSE 1
    END AS amount_vs_benchmark,
    0 AS had_pre_audit_adjustment,
    0 AS icd_code_missing
FROM map_claim_events
LEFT JOIN provider_profiles USING (provider_name)
LEFT JOIN member_profiles USING (hash_membership_no)
LEFT JOIN benefit_benchmarks USING (benefit_code)
