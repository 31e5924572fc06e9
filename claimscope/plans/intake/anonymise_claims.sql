-- uses: present_export
SELECT
    * EXCLUDE (patient_name, principal_member, membership_no, invoice_number, claim_no, policy_code),
    coalesce(sha256(membership_no)[:12], 'unknown') AS hash_membership_no,
    coalesce(sha256(invoice_number)[:12], 'unknown') AS hash_invoice_no,
    coalesce(sha256(claim_no)[:12], 'unknown') AS hash_claim_no,
    coalesce(sha256(policy_code)[:12], 'unknown') AS hash_policy_code
FROM present_export
