-- A table of claim events called `checked`, with the names of the built-in rules that fire.
SELECT
    *,
    list_filter([
        if(date_claimed - date_from > 90, 'Claim lag exceeds 90 days', NULL),
        if(claimed_amount / nullif(approved_amount, 0) > 3, 'Invoice inflation above 3x', NULL),
        if(icd_code IN ('Z51.9', 'Z00.0', 'Z76.9', 'Z71.9', 'Z53.9'), 'Vague ICD code used', NULL),
        if(date_claimed > audit_date, 'Claim filed after audit date', NULL),
        if(claimed_amount > 20000 AND icd_code IN ('Z51.9', 'Z00.0', 'Z76.9'),
           'High-value claim with vague diagnosis', NULL)
    ], lambda name: name IS NOT NULL) AS rule_names
FROM checked
