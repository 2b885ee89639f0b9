-- uses: audit_records
SELECT er_row_id, truth_row_id, mismatches_code, mismatches_columns, mismatch_deviation
FROM audit_records
WHERE audit = 'er'
