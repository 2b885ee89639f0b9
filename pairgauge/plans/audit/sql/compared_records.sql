-- uses: audit_records
SELECT
    er_row_id, truth_row_id, e.source_primary_key, e.target_primary_key,
    validation_status, mismatches_code, extra_or_missing_flag
FROM audit_records
WHERE audit = 'er' AND extra_or_missing_flag IS NULL
