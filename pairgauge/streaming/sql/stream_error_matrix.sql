-- uses: all_pairs
SELECT
    source_primary_key, target_primary_key, e.row_id, e.er_score,
    e.status AS match_status_er, t.status AS match_status_manual, error_matrix
FROM all_pairs
WHERE e IS NOT NULL
