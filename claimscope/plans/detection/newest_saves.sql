-- The newest save of each claim, with the time of its oldest.
SELECT *, min(saved_at) OVER (PARTITION BY claim_id) AS first_saved_at
FROM claim_saves
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY saved_at DESC, save_id DESC) = 1
