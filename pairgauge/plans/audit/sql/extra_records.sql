-- uses: audit_records
SELECT
    e.row_id, unnest(e.pair), e.status AS match_status_er,
    validation_status, mismatches_code, extra_or_missing_flag
FROM audit_records
WHERE audit = 'er' AND NOT extra_or_missing_flag
