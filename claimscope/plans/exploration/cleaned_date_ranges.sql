-- uses: clean_claims
SELECT column_name, min(moment)::DATE AS earliest, max(moment)::DATE AS latest
FROM clean_claims UNPIVOT INCLUDE NULLS (moment FOR column_name IN (claim_date, service_date, claim_audit_date))
GROUP BY column_name
