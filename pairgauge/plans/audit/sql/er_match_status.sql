-- uses: pair_rows
SELECT row_id, pair.*, status AS match_status_er FROM pair_rows WHERE side = 'er'
