-- uses: error_matrix, truth_match_status
WITH sides AS (
    SELECT 'er' AS side, * RENAME (match_status_er AS match_status) FROM error_matrix
    UNION ALL BY NAME
    SELECT 'truth' AS side, * RENAME (match_status_manual AS match_status) FROM truth_match_status
)
SELECT
    side,
    row_id,
    coalesce(nullif(COLUMNS('^(?:source|target)_.*'), ''), 'null') AS '\0',
    COLUMNS('^er_|_score$'),
    match_status,
    if(side = 'er', coalesce(error_matrix, 'null'), NULL) AS error_matrix,
    if(side = 'truth', coalesce(nullif(human_review, ''), 'null'), NULL) AS human_review
FROM sides
