-- uses: pair_rows
SELECT row_id, pair.*, status AS match_status_manual, human_review
FROM pair_rows
WHERE side = 'truth'
