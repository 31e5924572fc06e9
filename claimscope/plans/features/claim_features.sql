-- The seven core features of a table called `measured`, which has `member_key` and `claim_key`.
WITH own AS (
    SELECT
        *,
        invoice_amount / nullif(settled_amount, 0) AS ratio,
        CASE WHEN ratio > 10 THEN 10 ELSE ratio END AS capped,
        floor(date_diff('second', service_date, claim_date) / 86400) AS elapsed,
        CASE WHEN elapsed < 0 THEN 0 ELSE elapsed END AS delay
    FROM measured
), filled AS (
    SELECT
        *,
        median(capped) OVER () AS median_ratio,
        coalesce(capped, median_ratio) AS invoice_inflation_ratio,
        coalesce(delay, median(delay) OVER ()) AS claim_lag_days,
        CASE WHEN benefit_code IS NOT NULL
             THEN median(invoice_amount) OVER (PARTITION BY benefit_code)
        END AS benchmark
    FROM own
)
SELECT
    row_id,
    invoice_inflation_ratio,
    claim_lag_days,
    CASE WHEN icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9') THEN 1 ELSE 0 END AS icd_is_vague,
    CASE WHEN provider_name IS NULL THEN median_ratio
         ELSE favg(invoice_inflation_ratio) OVER (PARTITION BY provider_name)
    END AS provider_avg_inflation,
    CASE WHEN provider_name IS NOT NULL
         THEN count(claim_key) OVER (PARTITION BY provider_name)
    END AS provider_claim_count,
    CASE WHEN member_key IS NOT NULL
         THEN count(claim_key) OVER (PARTITION BY member_key)
    END AS member_claim_count,
    CASE WHEN invoice_amount IS NULL OR benchmark IS NULL THEN 1
         WHEN benchmark <> 0 THEN least(invoice_amount / benchmark, 10)
         WHEN invoice_amount > 0 THEN 10
         WHEN invoice_amount < 0 THEN '-infinity'::DOUBLE
         ELSE 1
    END AS amount_vs_benchmark
FROM filled
