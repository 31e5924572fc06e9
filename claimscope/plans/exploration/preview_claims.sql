-- uses: anonymise_claims
(SELECT 'head' AS edge, * FROM anonymise_claims ORDER BY row_id LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM anonymise_claims ORDER BY row_id DESC LIMIT 5)
