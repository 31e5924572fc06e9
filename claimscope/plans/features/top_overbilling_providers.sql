-- uses: provider_profiles
SELECT
    row_number() OVER (ORDER BY round(provider_avg_inflation, 9) DESC, provider_name)::INT AS rank_no,
    provider_name, provider_avg_inflation, provider_claim_count
FROM provider_profiles
QUALIFY rank_no <= 10
