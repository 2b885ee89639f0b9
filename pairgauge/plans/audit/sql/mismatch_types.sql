-- uses: audit_records
SELECT
    er_row_id, truth_row_id, mismatches_code, extra_or_missing_flag,
    if(mismatches_code LIKE '%0%', 'Mismatch', 'Match') AS final_status,
    mismatch_type
FROM audit_records
WHERE audit = 'er'
