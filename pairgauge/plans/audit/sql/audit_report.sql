-- The report of the default audit, without its batch id.
-- uses: audit_result
SELECT
    source_primary_key, target_primary_key, target_entity_id, human_review,
    match_status_er, match_status_manual, error_matrix,
    mismatches_code, mismatches_columns, mismatch_deviation, mismatch_type, validation_status
FROM audit_result
