-- uses: latest_rows, classed_pairs
SELECT row_id, pair.*, status AS match_status_er, error_matrix
FROM latest_rows LEFT JOIN classed_pairs USING (source_primary_key, target_primary_key)
WHERE side = 'er'
