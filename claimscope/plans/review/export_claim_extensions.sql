-- uses: worded_flags
SELECT
    claim_id,
    CASE WHEN overall_risk_level IS NULL THEN [] ELSE [
        {url: base || 'fraud-score', valueDecimal: round_even(score, 4), valueString: NULL::VARCHAR},
        {url: base || 'fraud-risk-level', valueDecimal: NULL, valueString: overall_risk_level},
        {url: base || 'fraud-rules-fired', valueDecimal: NULL, valueString: coalesce(fired, 'None')}
    ] END AS extensions
FROM (
    SELECT claim_id, 'https://claims.example/fhir/StructureDefinition/' AS base
    FROM (SELECT claim_id FROM claim_saves UNION SELECT claim_id FROM fraud_flags)
) LEFT JOIN worded_flags USING (claim_id)
