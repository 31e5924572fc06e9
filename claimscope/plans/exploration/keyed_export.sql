-- The whole typed export, with the keys that its features are counted by.
-- uses: typed_export
SELECT
    typed_export.*,
    if(membership_no IS NULL, 'UNKNOWN', hash_membership_no) AS member_key,
    claim_no AS claim_key
FROM typed_export JOIN present_export ON present_export.row_id = typed_export.row_id
