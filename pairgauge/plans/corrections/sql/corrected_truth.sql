-- The row that holds for each pair after all corrections.
-- uses: truth_events
SELECT * EXCLUDE (day) FROM truth_events
QUALIFY change_type IS DISTINCT FROM 'delete' AND row_number() OVER (
    PARTITION BY source_primary_key, target_primary_key
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
